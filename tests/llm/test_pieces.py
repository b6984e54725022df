"""SentencePiece ids against the library's own, on made-up texts."""

import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civicframe.llm.pieces import decoded, encoded

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys(spark):
    source = random.Random(3)
    texts = ["", None, " ", "  a", "a  b ", "▁x▁▁y", "é.à,ß;ÿ!÷.×.", "a.b.c..d ...e", "\n\nx\n", "日本語テキスト", "👍🏽 ok", "x" * 5000]
    texts += ["".join(source.choice("ab éß.,!?\n ▁日👍 \t÷TheIng") for _ in range(source.randrange(1, 60))) for _ in range(2000)]
    texts += texts[:20]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").coalesce(2)
    out = rows.withColumn("ids", encoded(F.col("text"), MODEL)).withColumn("back", decoded(F.col("ids"), MODEL)).collect()
    library = SentencePieceProcessor(model_file=MODEL)
    assert len(out) == len(texts)
    for row in out:
        assert row.ids == (None if row.text is None else library.encode(row.text)), row.text
        assert row.back == (row.text if row.text is None else row.text.replace("▁", " ")), row.text
    assert rows.limit(0).select(encoded(F.col("text"), MODEL)).collect() == []
