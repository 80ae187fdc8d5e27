"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from loko.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 80
    assert all(len(line.split(None, 1)) == 2 for line in lines)
