import sys

from subpop.cli import main

sys.exit(main())
