import sys

from telefeat.cli import main

sys.exit(main())
