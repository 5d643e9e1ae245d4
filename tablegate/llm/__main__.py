from tablegate.cli import get_module_jobs, main
from tablegate.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(jobs=get_module_jobs(jobs)))
