"""Small document tables with odd rows; all texts are made up for the tests."""

ODD_TEXTS = [None, "", " \t\n", "one", "Été à la plage\nÉté à la plage", "x" * 5000, "word " * 3000, "日本語 🙂 text"]


def documents(spark, texts, extra=True):
    """A table of ``texts`` with ids from 0, one repeated row and columns whose names operators use themselves."""
    rows = [(i, text, "en", f"host{i % 2}", i) for i, text in enumerate(texts)]
    rows += rows[-1:] if extra else []
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


def nothing(spark):
    return documents(spark, ["x"]).where("false")
