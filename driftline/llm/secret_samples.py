"""Generate labelled samples for `secret_scan.fit_randomness` from an unlabelled corpus.

Secrets are machine-generated random strings, so digests in common key encodings are valid positive examples.
Negative examples are words from the corpus and synthetic identifiers in common naming styles. Only built-in Spark
functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    get,
    lit,
    pmod,
    regexp_extract_all,
    split,
    xxhash64,
)

SAMPLE_DOCUMENTS = 500
GENERATED_ROWS = 2_000

# Words commonly found in code identifiers, config keys and file paths.
CODE_WORDS = """
    abstract access account action adapter add address admin alpha api application array assets async attribute auth
    backup balance base batch binary block buffer build button bytes cache callback channel check class client column
    com command component config connection content context controller count create current customer data database
    debug default delete deploy description directory docs download element enable engine error event example
    exception export factory field file filter find format function get global graph group handler header helper
    history home host html http id image import index info input instance interface internal item java job json key
    layout length library list listener load local lock log main manager map max message method model module name
    network next node null number object option order org output package page parse path policy pool post process
    product project property provider proxy public query queue read release remove report request resource response
    result schema search security server service session set settings size source src start static status storage
    stream string system table target task template test text thread time type update user utils value version view
    web widget window with worker write xml zone
""".split()

_RANDOM_STYLES = (
    "lower(hex(digest))",
    "hex(digest)",
    "base64(digest)",
    "translate(base64(digest), '+/=', '-_')",
    "translate(base64(digest), '+/=', '')",
    "upper(translate(base64(digest), '+/=', ''))",
    "lower(translate(base64(digest), '+/=', ''))",
)
_IDENTIFIER_STYLES = (
    "concat_ws('_', a, b, c)",
    "upper(concat_ws('_', a, b, c))",
    "concat_ws('-', a, b, number, c)",
    "concat_ws('/', a, number, initcap(b), c)",
    "concat_ws('_', initcap(a), initcap(b), number)",
    "concat_ws('-', initcap(a), initcap(b), number, number % 31)",
    "concat(a, initcap(b), initcap(c))",
    "concat(a, initcap(left(b, 3)), number % 20, initcap(left(a, 2)), initcap(right(b, 3)), initcap(c))",
    "concat(initcap(a), upper(left(b, 3)), initcap(c), number % 100)",
    "concat(repeat('-', 4), ' ', repeat('_', 4), ' ', number * number * 7919)",
)


def bootstrap_samples(docs: DataFrame, max_docs: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Return `value` and `is_secret` rows, taking non-secret words from the full text of up to `max_docs` documents.

    Documents are sampled by lowest id hash. If there are none, all non-secret words come from CODE_WORDS.
    """
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_docs)
    texts = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    plain_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Z]?[a-z]{2,}+(?![\w+/-])"), 0
    )
    words = texts.select(explode(plain_words).alias("word")).distinct()

    row_ids = docs.sparkSession.range(GENERATED_ROWS)
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    word_cols = {
        name: get(vocabulary, pmod(F.hash("id", lit(name)), len(CODE_WORDS)))
        for name in "abc"
    }
    identifier_parts = row_ids.withColumns(
        word_cols | {"number": expr("pmod(xxhash64(id), 100000)")}
    )
    digests = row_ids.selectExpr("unhex(sha2(string(id), 256)) AS digest")

    def build_samples(
        df: DataFrame, styles: tuple[str, ...], is_secret: bool
    ) -> DataFrame:
        return df.selectExpr(
            f"explode(array({', '.join(styles)})) AS value", f"{is_secret} AS is_secret"
        )

    return (
        build_samples(words, ("word", "upper(word)"), False)
        .unionByName(build_samples(identifier_parts, _IDENTIFIER_STYLES, False))
        .unionByName(build_samples(digests, _RANDOM_STYLES, True))
    )
