from edgewise.cli import get_module_jobs, main
from edgewise.llm import jobs

main(jobs=get_module_jobs(jobs))
