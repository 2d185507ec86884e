"""Entry point for ``python -m txnrisk``. See ``txnrisk.cli``."""

from txnrisk.cli import main

if __name__ == "__main__":
    main()
