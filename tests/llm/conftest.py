import os

import pytest
from tokenizers import Tokenizer

from jornada.llm.jobs import VOCABULARY_FILE
from jornada.llm.tokenization import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the vocabulary files")
    return tokenizer_file(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture
def small_pieces(spark):
    """Use more partitions and tiny Arrow batches, so that small tables exercise partition and batch boundaries."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
