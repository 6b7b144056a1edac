from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0, **more):
    """Rows as ``documents`` has them; ``texts`` may hold (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], DOCS)
    return df.withColumns({k: F.lit(v) for k, v in more.items()}).repartition(3)


def labels_of(pairs, ids):
    """The smallest id that each of ``ids`` reaches over ``pairs``."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least
