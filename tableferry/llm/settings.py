"""Settings for the built-in corpus jobs. The operators take all of these values as arguments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tableferry.llm.mixing import MixtureLevel, Mixture

N_NEIGHBOURS = 5
QUERY_ID_STEP = 50

QUALITY_THRESHOLD = 0.5

# Placeholder: the pages have no capture timestamp, but every WARC record requires one.
CAPTURED_AT = datetime(2025, 1, 1)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Documents have a source but no domain. Unlisted sources default to the "web" domain.
SOURCES_BY_DOMAIN = {
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "news": 0.2, "books": 0.2, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def training_mixture() -> Mixture:
    """Build a mixture of 80% of corpus tokens, weighted by domain, language, then evenly by source (max two epochs)."""
    domain = F.lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, share=0.8, max_epochs=2, seed=42)
