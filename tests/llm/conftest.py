import random

import pytest
from pyspark.sql import types as T

ROWS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
                     T.StructField("size", T.StringType()), T.StructField("_note", T.StringType())])


def invented_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, shared passages and lines, and odd cases."""
    rng = random.Random(5)
    words = [w + c for w in ("lorra", "tem", "vil", "Oka", "sur", "né", "zum", "pa") for c in ("", "s", "no", "ti,", "re.")]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage, common = line(60), line(9)
    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    for i in range(0, 60, 6):
        texts[i] += "\n" + common.upper() + " \n" + passage + "\t" + line(5)
    texts += [texts[3], texts[3], texts[4] + " end", "", " \n\t ", None, "one", "é", line(20_000), "a b " * 40, "<|endoftext|> x"]
    rows = list(enumerate(texts, 100))
    return [*rows, rows[3], (100, "another text under an id that is taken"), (None, texts[7]), (None, None)]


@pytest.fixture(scope="session")
def texts():
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, two of which clash with names the operators add or use."""
    rows = [(i, t, ["b", "a", None][n % 3], len(t or ""), "clash", None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, ROWS).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
