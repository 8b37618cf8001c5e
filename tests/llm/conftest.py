from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows, lang="en", source="s1"):
        full = [(*r, lang, source)[:4] if len(r) == 2 else tuple(r) for r in rows]
        full = [(*r, None if r[1] is None else len(r[1])) for r in full]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build
