import sys

from adrank.cli import main

sys.exit(main())
