import sys

from saleclock.cli import main

sys.exit(main())
