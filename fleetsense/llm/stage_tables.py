"""Tables that a Python worker keeps for the tasks of one stage.

Spark uses a worker for many tasks.  What one task has learned, such as the tokens of frequent words,
helps the next task of the same stage; a task of another stage should not find the memory taken.
"""

from __future__ import annotations

import os
from collections.abc import Callable

_kept: dict = {}


def release_other_stages() -> int | None:
    """Drop the tables of earlier stages; returns the stage of the running task, None outside of tasks."""
    from pyspark import TaskContext

    context = TaskContext.get()
    stage = context.stageId() if context else None
    if _kept.get("stage") != stage:
        _kept.clear()
        _kept["stage"] = stage
    return stage


def stage_table(name: object, make: Callable[[], object]) -> object:
    """The table ``name`` of the running task's stage, made at its first use."""
    if release_other_stages() is None:
        return make()
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def load_tokenizer(path: str):
    """A vocabulary file of the ``tokenizers`` library, set to encode on the one core that a task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
