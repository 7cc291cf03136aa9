import random
import re

from pyspark.sql.functions import col

from hedgerow.llm.spans import redact
from tests.llm.corpus import documents, collect_in_id_order


def test_redaction_matches_brute_force(spark):
    rng = random.Random(1)
    texts = []
    spans = []
    expected = []
    for size in [*range(1, 60), 1024, 2048, 5000]:
        text = "".join(rng.choices("aé😀\n", k=size))
        starts = rng.choices(range(size), k=rng.randint(0, 9))
        doc_spans = [
            {"start": start, "end": min(start + rng.randint(1, 1 + size // 6), size)}
            for start in starts
        ]
        masked_offsets = {
            i for span in doc_spans for i in range(span["start"], span["end"])
        }
        expected.append(
            re.sub(
                "#+",
                "<>",
                "".join(
                    "#" if i in masked_offsets else char for i, char in enumerate(text)
                ),
            )
        )
        texts.append(text)
        spans.append(doc_spans)
    docs = documents(spark, [*texts, None], spans=[*spans, []])
    redacted = docs.withColumn("text", redact(col("text"), col("spans"), "<>"))
    assert [row.text for row in collect_in_id_order(redacted)] == [*expected, None]
