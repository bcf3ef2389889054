import sys

from tallymill.cli import main
from tallymill.llm.commands import JOBS, REPORTS

sys.exit(main(reports=REPORTS, jobs=JOBS))
