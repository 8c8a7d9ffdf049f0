"""Small tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

from cartonflow.llm import encoding

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, kept boolean, hash long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build documents from texts or (doc_id, text, source) rows; further columns clash with names the operators use."""

    def build(rows):
        full = [(i, r, "s") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, None, "x", 7, True, None) for i, t, s in full], DOCS)

    return build


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def direct_ids(tokenizer_path):
    """Ids of a text as the tokenizer itself gives them."""
    from tokenizers import Tokenizer

    def encode(name, text):
        tokenizer = Tokenizer.from_str(encoding.load_spec(tokenizer_path(name)))
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, repeats, unusual white space and letters, and one long text."""
    long_text = " ".join(f"word{i % 977} and, {i}." for i in range(6000))
    return [None, "", " ", "\n\n", "a b c", "a b c", "  two  spaces \n x ", "Ünï cödé — ok.", "tab\tand\x0bvertical", "<|endoftext|> x", long_text]
