"""Command-line interface: ``python -m rollbook.llm JOB LOCATION OUTPUT``."""

import argparse

from rollbook.llm import jobs
from rollbook.session import start_session, working_copies

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.exact_copies,
        jobs.formatted_conversations,
        jobs.hard_negatives,
        jobs.license_labels,
        jobs.mixture_schedule,
        jobs.nearest_vectors,
        jobs.packed_pieces,
        jobs.periodic_runs,
        jobs.quality_verdicts,
        jobs.repeated_passages,
        jobs.simhash_components,
        jobs.toxicity_scores,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Run one job over a corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("location", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args()
    with working_copies():
        JOBS[options.job](start_session(), options.location).write.parquet(
            options.output
        )
