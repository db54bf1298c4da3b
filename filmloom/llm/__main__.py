"""Run one corpus job and store its result: `python -m filmloom.llm JOB DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from filmloom.llm.archives import archive_pages
from filmloom.llm.boilerplate import remove_site_boilerplate
from filmloom.llm.cotraining import score_quality
from filmloom.llm.decontamination import flag_benchmark_overlaps
from filmloom.llm.fingerprints import fingerprint_documents
from filmloom.llm.language import identify_languages
from filmloom.llm.near_duplicates import group_near_duplicates
from filmloom.llm.packing import pack_documents
from filmloom.llm.repeats import remove_repeated_passages
from filmloom.llm.toxicity import score_toxicity
from filmloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        archive_pages,
        fingerprint_documents,
        flag_benchmark_overlaps,
        group_near_duplicates,
        identify_languages,
        pack_documents,
        remove_repeated_passages,
        remove_site_boilerplate,
        score_quality,
        score_toxicity,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="filmloom.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument("--master", help="Spark master URL, such as local[8]")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
