import sys

from netlapse.cli import main

sys.exit(main())
