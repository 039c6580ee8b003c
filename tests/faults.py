"""Fault injection: fail a job after it writes a table's files but before it commits them."""

from contextlib import contextmanager
from unittest.mock import patch

from saleclock.sources.commits import CommitFolder


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping_before_commit(table_name: str):
    original_finish = CommitFolder.finish

    def finish_or_fail(commit_folder, commit):
        if commit_folder.path.endswith(f"/{table_name}"):
            raise InjectedFailure(table_name)
        original_finish(commit_folder, commit)

    with patch.object(CommitFolder, "finish", finish_or_fail):
        yield
