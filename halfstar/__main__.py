import sys

from halfstar.cli import main

sys.exit(main())
