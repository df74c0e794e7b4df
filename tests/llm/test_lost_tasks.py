"""Tests that task retries do not change results."""

from tests.compare import assert_same_rows
from tests.llm.texts import make_document, create_documents_df, prose
from tests.test_lost_tasks import failing_once
from ticklake.llm.lm_scoring import LanguageModel, TrainingConfig
from ticklake.llm.mixing import SourceMixer
from ticklake.llm.simhash import SimHash
from ticklake.llm.token_shards import tokenize_documents
from ticklake.sources.storage import materialise

ROWS = [make_document(n, prose(n % 40), f"source {n % 3}") for n in range(60)]


def test_retries_do_not_affect_deduplication_mixing_or_tokenization(spark):
    def run_pipeline(wrap_input):
        deduplicated_df = SimHash().apply(wrap_input(create_documents_df(spark, ROWS)))
        return tokenize_documents(
            wrap_input(materialise(SourceMixer().apply(deduplicated_df)))
        ).drop("shard")

    assert_same_rows(run_pipeline(failing_once), run_pipeline(lambda df: df))


def test_retries_do_not_double_count_tokens(spark):
    model = LanguageModel.learn(
        failing_once(create_documents_df(spark, ROWS)), TrainingConfig(n_portions=1)
    )
    assert model.n_tokens == 60 * 81
