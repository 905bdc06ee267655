from tallyworks.cli import get_module_jobs, main
from tallyworks.llm import queries

if __name__ == "__main__":
    main(offered=get_module_jobs(queries))
