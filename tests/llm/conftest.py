"""Model fixtures shared across test modules, each fitted once per session."""

import random

import pytest

from riskframe.llm import jobs, language, pii, secret_scan, toxicity
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="session")
def plain_docs(spark):
    rng = random.Random(0)
    return documents(
        spark,
        [
            ". ".join(generate_text(rng, 9).capitalize() for _ in range(8))
            for _ in range(300)
        ],
    )


@pytest.fixture(scope="session")
def tagger(plain_docs):
    return pii.bootstrap_pii_tagger(plain_docs)


@pytest.fixture(scope="session")
def classifier(plain_docs):
    return secret_scan.bootstrap_secret_classifier(plain_docs)


@pytest.fixture(scope="session")
def filters(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    return language.fit_language_filters(
        create_local_dataframe(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="session")
def toxicity_model(spark):
    """Model fitted on a corpus in which the made-up word "zorg" marks a document as toxic."""
    rng = random.Random(2)
    texts = [
        (" zorg " if doc_id % 4 == 0 else " ").join(
            generate_text(rng, 20) for _ in range(4)
        )
        for doc_id in range(200)
    ]
    labels = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    return toxicity.fit_toxicity_model(documents(spark, texts), labels)


@pytest.fixture(scope="session")
def vocabulary():
    return jobs.load_vocabulary()
