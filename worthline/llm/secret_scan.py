"""Secret scanning that uses distinct owner counts to separate live credentials from examples.

A key from a tutorial appears in the repositories of many unrelated owners, while a leaked key
belongs to one. Candidates are therefore hashed and counted across the corpus before classification.
Only built-in Spark functions are used, and secrets are stored and shuffled only as hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    floor,
    get,
    ifnull,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from worthline.llm.columns import (
    bind,
    sha256_digest,
    document_key,
    unique_column_name,
    text_or_empty,
)
from worthline.llm.spans import redact
from worthline.llm.tables import join_to_documents, join_lookup
from worthline.sources.storage import pin


class SecretDetector(NamedTuple):
    """A regex whose match ends with a secret of at least ``min_length`` characters in ``group``.

    Set ``needs_cue`` for patterns that also match harmless values, to require a preceding context
    keyword.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    needs_cue: bool = False


# Generic credential patterns. Matches are reported regardless of verdict.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", r"[0-9a-f]{24,}", needs_cue=True),
)
# Published token formats. Matches are reported only if classified as at risk.
FORMAT_DETECTORS = (
    SecretDetector(
        "provider",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
    ),
    SecretDetector(
        "web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w+/=\s]++)(?=-----END)",
        1,
        40,
    ),
    SecretDetector("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
KINDS = BASE_KINDS + tuple(detector.kind for detector in FORMAT_DETECTORS)

# Common placeholders used instead of real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)
MIN_DISTINCT_CHARACTERS = 4
# Keywords shortly before a value, on the same line, that indicate a credential and not a checksum.
CONTEXT_KEYWORD_PATTERN = (
    r"(?i)(auth(?!or\b)|bearer|credential|key|passw|secret|session|token)[^\n]*\z"
)
CONTEXT_WINDOW_CHARS = 40
AT_RISK_VERDICTS = ("live", "shared")


@dataclass(frozen=True)
class PublicExampleThresholds:
    """Minimum owner and repository counts for a value to be a public example. Both must be met."""

    owners: int = 5
    repositories: int = 10


class SecretScan(NamedTuple):
    """The result tables of a secret scan.

    ``ownership`` has one row per value: ``secret_hash``, ``n_matches``, ``n_repositories``,
    ``n_owners`` and ``verdict``. ``findings`` has one row per document: ``doc_id``, ``key`` and
    ``spans`` of (start, kind, end, secret_start, verdict, n_owners, n_repositories), sorted by
    start.
    """

    ownership: DataFrame
    findings: DataFrame


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    thresholds: PublicExampleThresholds = PublicExampleThresholds(),
) -> SecretScan:
    """Find credentials in each document and classify them by how widely they occur in the corpus.

    The verdict is ``example`` for a value that meets ``thresholds``, ``placeholder`` for a dummy
    value, ``identifier`` for a hex string that never follows a context keyword, ``live`` for a
    value with a single owner, and otherwise ``shared``. If ``owner`` is omitted, repositories are
    parsed as ``owner/name``. Null repositories count as one, as do null owners, so neither nulls
    nor duplicate rows make a value look public. Null or empty text has no spans, and long text is
    scanned without truncation.
    """
    repository = concat_ws("", repository)
    owner = (
        substring_index(repository, "/", 1) if owner is None else concat_ws("", owner)
    )
    matches = [
        _find_matches(text_or_empty(), detector)
        for detector in BASE_DETECTORS + FORMAT_DETECTORS
    ]
    scanned = pin(
        docs.select(
            monotonically_increasing_id().alias("row"),
            document_key().alias("key"),
            owner.alias("owner"),
            repository.alias("repository"),
            concat(*matches).alias("candidates"),
        )
    )
    candidates = scanned.select(
        "row", "key", "owner", "repository", inline("candidates")
    )
    ownership = pin(_classify_secrets(candidates, thresholds))

    span = struct(
        "start", "kind", "end", "secret_start", "verdict", "n_owners", "n_repositories"
    )
    is_reported = col("kind").isin(*BASE_KINDS) | col("verdict").isin(*AT_RISK_VERDICTS)
    matched = (
        join_lookup(candidates, ownership, "secret_hash")
        .groupBy("row", "key")
        .agg(sort_array(collect_list(when(is_reported, span))).alias("spans"))
    )
    unmatched = scanned.filter(size("candidates") == 0).select("row", "key", array())
    return SecretScan(
        ownership, matched.union(unmatched).select("key.doc_id", "key", "spans")
    )


def redact_secrets(
    docs: DataFrame,
    scan: SecretScan,
    placeholder: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the live and shared secrets found by ``scan`` in ``text`` with ``placeholder``.

    In an assignment, only the value is redacted. All rows and other columns are preserved, except
    that ``length_column``, if given, is updated to the new length of each redacted text.
    """
    temp_col = unique_column_name(docs, "at_risk")
    at_risk = F.filter("spans", lambda span: span["verdict"].isin(*AT_RISK_VERDICTS))
    findings = scan.findings.select("key", at_risk.alias(temp_col)).filter(
        size(temp_col) > 0
    )
    spans = col(temp_col)
    redacted_text = redact(
        col("text"), spans["secret_start"], spans["end"], placeholder
    )
    redacted_docs = join_to_documents(docs, findings, "left").withColumn(
        "text", redacted_text
    )
    if length_column:
        length = when(spans.isNull(), col(length_column)).otherwise(F.length("text"))
        redacted_docs = redacted_docs.withColumn(length_column, length)
    return redacted_docs.drop(temp_col)


def _classify_secrets(
    candidates: DataFrame, thresholds: PublicExampleThresholds
) -> DataFrame:
    """Compute each value's match, repository and owner counts, and assign its verdict.

    Pre-aggregation reduces hot keys to one row per repository.
    """
    is_public = (col("n_owners") >= thresholds.owners) & (
        col("n_repositories") >= thresholds.repositories
    )
    verdict = (
        when(is_public, "example")
        .when(~col("looks_live"), "placeholder")
        .when(~col("is_cued"), "identifier")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return (
        candidates.groupBy("secret_hash", "looks_live", "owner", "repository")
        .agg(count("*").alias("count"), bool_or("is_cued").alias("is_cued"))
        .groupBy("secret_hash", "looks_live")
        .agg(
            bool_or("is_cued").alias("is_cued"),
            F.sum("count").alias("n_matches"),
            count("*").alias("n_repositories"),
            count_distinct("owner").alias("n_owners"),
        )
        .withColumn("verdict", verdict)
        .drop("looks_live", "is_cued")
    )


def _find_matches(text: Column, detector: SecretDetector) -> Column:
    """Return a detector's leftmost non-overlapping matches with their offsets.

    Spark has no function that returns all match offsets, so they are derived from the lengths of
    the matches and the gaps between them. Gaps are computed only for rows with a match.
    """
    pattern = lit(detector.pattern)

    def build_candidate(match: Column) -> Column:
        end, secret = match["end"], match["secret"]
        has_keyword = right(match["gap"], lit(CONTEXT_WINDOW_CHARS)).rlike(
            CONTEXT_KEYWORD_PATTERN
        )
        return struct(
            lit(detector.kind).alias("kind"),
            (end - F.length(match["match"])).alias("start"),
            end.alias("end"),
            (end - F.length(secret)).alias("secret_start"),
            sha256_digest(secret).alias("secret_hash"),
            _looks_live(secret).alias("looks_live"),
            (has_keyword if detector.needs_cue else lit(True)).alias("is_cued"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = (
            regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )
        located = arrays_zip(gaps, matches, secrets, _prefix_sums(lengths)).cast(
            "array<struct<gap: string, match: string, secret: string, end: int>>"
        )
        valid = F.filter(
            located, lambda match: F.length(match["secret"]) >= detector.min_length
        )
        return when(size(matches) > 0, transform(valid, build_candidate)).otherwise(
            array()
        )

    return bind(regexp_extract_all(text, pattern, 0), locate_matches)


def _looks_live(secret: Column) -> Column:
    n_distinct_chars = size(array_distinct(split(secret, "")))
    return (n_distinct_chars >= MIN_DISTINCT_CHARACTERS) & ~secret.rlike(
        PLACEHOLDER_PATTERN
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array with an O(n log n) Hillis-Steele scan."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + ifnull(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return bind(numbers, scan)
