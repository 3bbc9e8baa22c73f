import pytest

from stopwise.llm.blocks import BLOCK_BYTES_OPTION


@pytest.fixture
def small_blocks(set_options):
    """Lower the block size so that even a small corpus is split into many blocks."""
    set_options({BLOCK_BYTES_OPTION: "20000"})
