"""End-to-end tests from raw documents to packed sequences. Toxic words are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from siltline.llm.queries import PACKING_TOKENIZER
from siltline.llm.tokenizing import tokenizer_file
from siltline.session import materialize
from tests.llm.plain import generate_text

PASSAGE = generate_text(1001, 60)
ITEM = generate_text(1002, 20)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 100 + 10 * doc_id) for doc_id in range(40)}
INJECTED_DOCS = {
    **{doc_id: f"blorg {generate_text(doc_id, 80)} snarf" for doc_id in range(40, 55)},
    60: CLEAN_DOCS[1],
    61: f"{CLEAN_DOCS[39].upper().replace('É', 'é')} end",
    70: f"{generate_text(70, 200)} {PASSAGE}",
    71: f"{PASSAGE} {generate_text(71, 200)}",
    80: f"{generate_text(80, 200)} {ITEM}",
    90: None,
    91: "",
}


@pytest.fixture
def folder(corpus, cluttered, frame, tmp_path):
    rows = [*(CLEAN_DOCS | INJECTED_DOCS).items(), (2, CLEAN_DOCS[2]), (None, "no id")]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(55)]
    cluttered(corpus(rows)).write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, toxic int", *labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    frame("item_id long, text string", (1, ITEM)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_removes_injected_cases_and_preserves_clean_documents(spark, folder):
    tokens_by_doc = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        70: f"{generate_text(70, 200)} ",
        71: generate_text(71, 200),
        90: "",
    }


def test_stages_preserve_schema_on_empty_input(spark, folder):
    docs = materialize(spark.read.parquet(f"{folder}/documents.parquet").limit(0))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, folder)
        assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == 0
    assert pack_stage(spark, docs, folder).count() == 0
