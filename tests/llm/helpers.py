"""Small inputs that the corpus tests share."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with the given texts and sources."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENT)
