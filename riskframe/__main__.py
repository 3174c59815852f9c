import sys

from riskframe.cli import main

sys.exit(main())
