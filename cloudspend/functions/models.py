"""Model names, model families and SKU cleaning.

One rule list drives both sides of the attribution join: audit log model names are
matched by case-sensitive prefix, cleaned billing SKUs by substring of the lower-cased
text (SQL LIKE semantics, so '_' matches any one character). Order matters: minor
versions come before their base version, and the first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (family, audit model-name prefixes, lower-cased SKU substrings), in match order.
MODEL_FAMILY_RULES = (
    ("sonnet-3.5", ("claude-3-5-sonnet", "claude-3.5-sonnet"), ("3.5 sonnet", "3-5 sonnet", "3_5 sonnet")),
    ("haiku-3.5", ("claude-3-5-haiku", "claude-3.5-haiku"), ("3.5 haiku", "3-5 haiku", "3_5 haiku")),
    ("opus-3", ("claude-3-opus", "claude-3.0-opus"), ("opus 3", "3 opus")),
    ("sonnet-4.6", ("claude-sonnet-4-6",), ("sonnet 4.6", "sonnet 4 6")),
    ("sonnet-4.5", ("claude-sonnet-4-5",), ("sonnet 4.5", "sonnet 4 5")),
    ("sonnet-4", ("claude-sonnet-4",), ("sonnet 4", "sonnet-4")),
    ("opus-4.8", ("claude-opus-4-8",), ("opus 4.8", "opus 4 8")),
    ("opus-4.7", ("claude-opus-4-7",), ("opus 4.7", "opus 4 7")),
    ("opus-4.6", ("claude-opus-4-6",), ("opus 4.6", "opus 4 6")),
    ("opus-4.5", ("claude-opus-4-5",), ("opus 4.5", "opus 4 5")),
    ("opus-4.1", ("claude-opus-4-1",), ("opus 4.1", "opus 4 1")),
    ("opus-4", ("claude-opus-4",), ("opus 4",)),
    ("haiku-4.5", ("claude-haiku-4-5",), ("haiku 4.5", "haiku 4 5")),
    ("haiku-4", ("claude-haiku-4",), ("haiku 4", "haiku-4")),
    ("fable-5", ("claude-fable-5",), ("fable 5", "fable-5")),
    ("gemini-2.5-flash", ("gemini-2.5-flash",), ("gemini 2.5 flash",)),
    ("gemini-2.5-pro", ("gemini-2.5-pro",), ("gemini 2.5 pro",)),
    ("gemini-2.0-flash", ("gemini-2.0-flash",), ("gemini 2.0 flash",)),
    ("gemini-3.0-pro", ("gemini-3.0-pro",), ("gemini 3.0 pro",)),
    ("gemini-3.0-flash", ("gemini-3.0-flash",), ("gemini 3.0 flash",)),
)

# Fallback family for a prediction call whose model name could not be read.
UNKNOWN_MODEL = "unknown"

# Model name in an audit resource name: lower-case letters, digits, dots and hyphens
# after '/models/', ending at '@' or at the end of the text (\z: no final-newline slack).
MODEL_NAME_PATTERN = r"/models/([a-z0-9.-]+?)(?:@|\z)"

# SKU cleaning, applied in order. (?d) makes '.' stop only at '\n'.
SKU_GARDEN_PREFIX = r"(?i)^Cloud Vertex AI Model Garden Model as a Service "
SKU_REGION_SUFFIX = r"(?d) — .*"
# The tail that tells token kinds apart: whole words with white space before each.
SKU_TOKEN_SUFFIX = (r"(?is)(?:\s+Cached)?(?:\s+Thinking)?(?:\s+(?:Text|Audio))?\s+(?:Input|Output)"
                    r"(?:\s+(?:Token|Caching))?(?:\s.*)?\z")

# Cleaned SKUs naming non-inference products, excluded from attribution (any case).
NON_INFERENCE_SKU = r"(?i)(storage|colab|grounding|training)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_name(resource_name) -> Column:
    """Model id from an audit resource name, or NULL."""
    extracted = F.regexp_extract(_col(resource_name), MODEL_NAME_PATTERN, 1)
    return F.nullif(extracted, F.lit(""))


def audit_model_family(name, rules=MODEL_FAMILY_RULES) -> Column:
    """Family of an audit model name: first prefix match, else the name, else 'unknown'."""
    n = _col(name)
    expr = None
    for family, prefixes, _ in rules:
        cond = None
        for prefix in prefixes:
            c = n.startswith(prefix)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.coalesce(n, F.lit(UNKNOWN_MODEL)))


def sku_model_family(sku, rules=MODEL_FAMILY_RULES, lowered: bool = False) -> Column:
    """Family of a cleaned SKU: first substring match on the lower-cased text, else that text.

    With `lowered`, `sku` is already lower-cased (a projected column), so the text is
    not lower-cased again inside every conditional branch.
    """
    low = _col(sku) if lowered else F.lower(_col(sku))
    expr = None
    for family, _, substrings in rules:
        cond = None
        for sub in substrings:
            c = low.like(f"%{sub}%")
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(low)


def clean_sku(sku) -> Column:
    """Strip the model-garden prefix, the region suffix and the token-type tail."""
    s = F.regexp_replace(_col(sku), SKU_GARDEN_PREFIX, "")
    s = F.regexp_replace(s, SKU_REGION_SUFFIX, "")
    return F.regexp_replace(s, SKU_TOKEN_SUFFIX, "")


def is_inference_sku(cleaned_sku) -> Column:
    """True for SKUs billed for inference; NULL SKUs count as not inference."""
    s = _col(cleaned_sku)
    return s.isNotNull() & ~s.rlike(NON_INFERENCE_SKU)


def is_model_service(service_name) -> Column:
    """Model services: names starting 'Claude' or equal to 'Vertex AI' (case-sensitive)."""
    s = _col(service_name)
    return s.startswith("Claude") | (s == F.lit("Vertex AI"))
