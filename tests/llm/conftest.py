"""Fixtures that exercise the large-corpus code paths with small corpora."""

from collections.abc import Callable

import pytest

from recordflow.llm.blocks import BLOCK_BYTES, FAN_OUT


@pytest.fixture
def many_blocks(set_conf: Callable[[str, object], None], as_on_a_cluster: None) -> None:
    """Force tiny blocks, a multi-stage shuffle of their entries into buckets, and salted joins."""
    set_conf(BLOCK_BYTES, 8_000)
    set_conf(FAN_OUT, 4)
