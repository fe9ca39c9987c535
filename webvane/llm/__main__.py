"""Run text jobs via `python -m webvane.llm JOB FOLDER`, with the same options as the main CLI."""

import sys

from webvane.cli import main
from webvane.llm import queries

JOBS_BY_AREA = {
    "Filters": (
        queries.language_predictions,
        queries.quality_verdicts,
        queries.benchmark_overlap,
    ),
    "Duplicates": (
        queries.simhash_components,
        queries.repeated_bytes,
        queries.repeated_passages,
    ),
    "Scans": (queries.secret_spans, queries.license_labels),
    "Tokens": (queries.token_round_trip,),
}

if __name__ == "__main__":
    sys.exit(main(areas=JOBS_BY_AREA))
