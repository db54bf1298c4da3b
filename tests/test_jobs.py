"""Tests for the public job registry."""

import inspect
import re
from pathlib import Path

from filmloom.cli import main
from filmloom.jobs import all_jobs


def test_jobs_require_only_spark_and_data_dir():
    for job in all_jobs().values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]


def test_cli_and_docs_list_same_jobs(capsys):
    main(["list"])
    cli_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert (
        dict(re.findall(r"^\| `(\w+)` \| `[\w.]+` \| (.*) \|$", jobs_doc, re.MULTILINE))
        == cli_jobs
    )
    assert list(cli_jobs) == list(all_jobs())
