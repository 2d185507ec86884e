from __future__ import annotations

import re

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    read_table_rows,
)
from txnrisk.llm import licenses, queries

# Abridged license texts with a fictional copyright holder.
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided:"
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_NO_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."
COPYRIGHT_HEADER = "/* Copyright (c) 2020 Example Inc. All rights reserved.\n *"
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful."""

CASES = {
    "\n".join(
        [
            COPYRIGHT_HEADER,
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_NO_ENDORSEMENT_CLAUSE,
        ]
    ): (["BSD-3-Clause"], "permissive"),
    "\n".join([COPYRIGHT_HEADER, BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE]): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    "\n".join([BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_GRANT]): ([], "unrecognized"),
    MIT: (["MIT"], "permissive"),
    MIT.replace("#\n", "\nYou must also send a postcard.\n"): ([], "unrecognized"),
    GPL.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    "no full stop\nThis work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licenced under GPLv2": (["GPL-2.0"], "copyleft"),
    "Released under the GPL. See there.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    'Licensed under the Apache License, Version 2.0 (the "License").': (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License. Photos: ALL RIGHTS RESERVED.": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], "none"),
    "They lost a driving licence at MIT. All rights have limits.": ([], "none"),
}


def test_identifies_licenses_from_ordered_sentences(spark):
    rows = sorted(
        licenses.scan_licenses(create_documents_df(spark, enumerate(CASES))).collect()
    )
    assert {
        text: (row.licenses, row.terms) for text, row in zip(CASES, rows, strict=True)
    } == CASES
    assert (
        rows[2].sentence_ids
        == rows[2].unmatched_ids
        == ["bsd_binary", "bsd_source", "bsd_grant"]
    )


def test_scan_handles_edge_cases_and_long_texts(spark):
    rows = [
        *edge_case_rows(),
        (1, "Some words. " * 100_000 + "Released under the MIT License. " * 500),
    ]
    result_df = licenses.scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "terms"
    )
    assert as_multiset(result_df) == as_multiset(
        (doc_id, "permissive" if doc_id == 1 else "none") for doc_id, _ in rows
    )
    assert licenses.scan_licenses(create_documents_df(spark, [])).count() == 0


def test_detects_license_at_end_of_multi_megabyte_sentence(spark):
    text = (
        "some rights and no full stop " * 100_000
        + "not licensed under the GPL but released under the MIT license"
    )
    assert licenses.scan_licenses(
        create_documents_df(spark, [(1, text)])
    ).first().licenses == ["MIT"]


def test_report_detects_all_license_notices(spark, data_dir):
    notices = {
        "GPL-3.0": "GNU General Public License, version 3",
        "All-Rights-Reserved": "All rights reserved",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "MIT": "the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
    }
    report = queries.license_scan(spark, data_dir).collect()
    actual = {row.doc_id: set(re.findall("[^,]+", row.licenses)) for row in report}
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert actual == {
        doc_id: {name for name, notice in notices.items() if notice in text}
        for doc_id, text in rows
    }
