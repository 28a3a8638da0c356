import sys

from spotwatt.cli import main

sys.exit(main())
