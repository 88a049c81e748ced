"""Lets the corpus jobs run as `python -m tillsight.llm`."""

from tillsight.cli import get_module_jobs, run_command
from tillsight.llm import jobs

if __name__ == "__main__":
    run_command(
        "tillsight.llm",
        "Prepare text for language-model training.",
        get_module_jobs(jobs),
    )
