import sys

from tablecraft.cli import main
from tablecraft.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={function.__name__: function for function in JOBS}))
