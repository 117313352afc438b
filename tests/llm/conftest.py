"""Small tables that the tests of the text operators build themselves."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "src0", len(t) if t is not None else None) for i, t in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Made-up texts with what tends to break text code: nulls, blanks of all kinds,
#: special tokens, combining marks, repeated rows and a very long text.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words, it's 42.",
    "a  b \n c\t\td ",
    "ﬁn Été İ! ΣΣ 日本語 \U0001f642​_x\x00y",
    "<|endoftext|> and <|startoftext|>x",
    "repeated row here",
    "repeated row here",
    "long text with words " * 4000,
]
