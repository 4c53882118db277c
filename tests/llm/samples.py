"""Small tables for the tests. All texts and credentials are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, pool=400):
    r = random.Random(seed)
    return [f"w{r.randrange(pool)}" for _ in range(n)]


def text_rows():
    """Unrelated texts, copies, near copies, shared passages and odd rows."""
    texts = [" ".join(words(k, 30 + 7 * k)) for k in range(12)]
    base = words(99, 200)
    for k in range(9):
        changed = list(base)
        changed[20 * k + 5] = f"changed{k}"
        texts.append(" ".join(changed))
    passage = " ".join(words(7, 60))
    texts += [texts[3], texts[3].upper(), texts[4] + "\n\t" + passage, passage + " " + texts[5], passage + "  " + passage]
    texts += [None, "", " \n", "one", "one", "Two words", "é ü ß", "x" * 50_000, " ".join(words(5, 30_000, 50_000))]
    return [(k, t, None, f"s{k % 3}" if k % 7 else None, len(t) if t else None) for k, t in enumerate(texts)]


def documents(spark, rows=None):
    return spark.createDataFrame(text_rows() if rows is None else rows, DOCS)
