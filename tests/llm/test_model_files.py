import numpy as np
import pytest

from tablecraft.errors import SchemaError
from tablecraft.llm.byte_network import ByteNetwork
from tablecraft.llm.jobs import document_languages, quality_scores, read_corpus_table
from tablecraft.llm.language import LanguageModel
from tablecraft.llm.model_files import load_model, save_model
from tests.support import assert_rows


def test_load_restores_exact_weights_and_rejects_wrong_model_type(spark, tmp_path):
    network = ByteNetwork.untrained(np.inf, np.random.default_rng(17))
    path = f"{tmp_path}/model"
    save_model(spark, network, path)
    for loaded, saved in zip(
        load_model(spark, ByteNetwork, path), network, strict=True
    ):
        np.testing.assert_array_equal(loaded, saved, strict=True)
    with pytest.raises(SchemaError, match="LanguageModel"):
        load_model(spark, LanguageModel, path)


@pytest.mark.parametrize("job", [document_languages, quality_scores])
def test_saved_model_scores_unlabelled_corpus(spark, data_dir, tmp_path, job):
    labelled_dir = f"{data_dir}/sf0.001"
    model_dir = f"{tmp_path}/model"
    texts = read_corpus_table(spark, labelled_dir, "documents").select("doc_id", "text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    expected = job(spark, labelled_dir, model_dir=model_dir)
    assert_rows(job(spark, str(tmp_path), model_dir=model_dir), expected)
