import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import collect_by_doc_id, generate_prose
from tidesift.llm.sentence_pieces import decode_pieces


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, piece_model
):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 600) for _ in range(10)]
    footer = "\nAbout us\nContact\nAll rights reserved"
    question = generate_prose(rng, 20)
    first_page, second_page, long_page = (generate_prose(rng, 600) for _ in range(3))
    three_lines = "\n".join(generate_prose(rng, 50) for _ in range(3))
    cases = [
        *zip(clean_texts, clean_texts),
        (None, None),
        (generate_prose(rng, 300).replace(" ", " | "), None),
        (first_page + footer, first_page + footer),
        (second_page + footer, second_page),
        (three_lines, three_lines),
        (three_lines, None),
        (clean_texts[0], None),
        (f"Reposted: {clean_texts[1]}", None),
        (f"{generate_prose(rng, 100)} {question}", None),
        (f"{question} {long_page}", f" {long_page}"),
    ]
    texts = [text for text, _ in cases]
    lengths = [len(text or "") for text in texts]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "n_chars": lengths,
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    decoded_df = decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), piece_model)
    expected = [
        (doc_id, output, len(output), "en")
        for doc_id, (_, output) in enumerate(cases)
        if output
    ]
    assert (
        collect_by_doc_id(decoded_df, "doc_id", "text", "n_chars", "lang") == expected
    )
