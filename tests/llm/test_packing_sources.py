"""Shares that the mixture can't hold are refused."""

import os

import pytest
from meterstream.llm import packing


def test_shares_must_be_positive(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, source string")
    with pytest.raises(ValueError, match="share"):
        packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), shares={"x": 0})
