"""A pytest plugin that runs tests in parallel worker processes, each with its own Spark session.

On small data Spark mostly waits between short jobs, so one session leaves most cores idle.
Set ``TEST_PROCESSES=1`` to run serially.
"""

import multiprocessing
import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, groupby, pairwise
from multiprocessing.connection import Connection, wait

import pytest

CORES_PER_PROCESS = 2
MAX_PROCESSES = 5


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    """Fork the workers and report their results as they arrive.

    The first worker starts with all tests marked ``runs``, because they share background queries.
    """
    config = session.config
    query_items = [item for item in session.items if item.get_closest_marker("runs")]
    other_items = [
        item for item in session.items if not item.get_closest_marker("runs")
    ]
    groups = [
        list(group) for _, group in groupby(other_items, lambda item: item.parent)
    ]
    default_workers = min(MAX_PROCESSES, (os.cpu_count() or 1) // CORES_PER_PROCESS + 1)
    num_workers = min(
        int(os.environ.get("TEST_PROCESSES", default_workers)),
        len(groups) + bool(query_items),
    )
    is_normal_run = not (
        session.testsfailed or config.option.collectonly or config.option.usepdb
    )
    if num_workers < 2 or not is_normal_run or not hasattr(os, "fork"):
        return None
    context = multiprocessing.get_context("fork")
    scheduler = _TestScheduler(groups)
    workers = {}
    for assigned_items in [query_items, *[[]] * (num_workers - 1)]:
        receiver, sender = context.Pipe(duplex=False)
        workers[receiver] = context.Process(
            target=_Worker(session, sender).run, args=[assigned_items, scheduler]
        )
        workers[receiver].start()
        sender.close()
    try:
        while workers and not session.shouldfail:
            for receiver in wait(workers):
                with suppress(EOFError):
                    data = receiver.recv()
                    report = config.hook.pytest_report_from_serializable(
                        config=config, data=data
                    )
                    config.hook.pytest_runtest_logreport(report=report)
                    continue
                finished_worker = workers.pop(receiver)
                finished_worker.join()
                if finished_worker.exitcode:
                    raise session.Failed("a test process died")
    finally:
        for worker in workers.values():
            worker.terminate()
    return True


class _TestScheduler:
    """Assigns each test class or module to the next available worker."""

    def __init__(self, groups: list[list[pytest.Item]]) -> None:
        self.groups = groups
        self.taken = multiprocessing.get_context("fork").Value("i", 0)

    def __iter__(self) -> Iterator[pytest.Item]:
        while True:
            with self.taken.get_lock():
                group_index = self.taken.value
                self.taken.value += 1
            if group_index >= len(self.groups):
                return
            yield from self.groups[group_index]


class _Worker:
    """Runs tests in a forked process and sends their reports to the parent."""

    def __init__(self, session: pytest.Session, parent: Connection) -> None:
        self.session = session
        self.parent = parent

    def run(self, assigned_items: list[pytest.Item], scheduler: _TestScheduler) -> None:
        config, self.session.items = self.session.config, assigned_items
        config.pluginmanager.register(self)
        config.get_terminal_writer().write = lambda *args, **kwargs: None
        for item, next_item in pairwise(chain(assigned_items, scheduler, [None])):
            config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        config = self.session.config
        self.parent.send(
            config.hook.pytest_report_to_serializable(config=config, report=report)
        )
