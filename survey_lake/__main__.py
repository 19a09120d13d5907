"""Run a job from the command line; see ``python -m survey_lake --help``."""

import sys

from survey_lake.cli import main

sys.exit(main())
