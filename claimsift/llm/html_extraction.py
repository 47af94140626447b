"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    inline,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from claimsift.llm.chain_crf import ChainCrf
from claimsift.llm.frames import bounded_sample, map_texts, stored
from claimsift.llm.html_blocks import ARTICLE, FURNITURE, parse_page
from claimsift.llm.html_features import (
    FEATURE_COLUMNS,
    INDICATOR_OFFSETS,
    NUM_INDICATORS,
    RelativePosition,
    Zone,
    block_features,
    one_hot_encode,
    same_region_as_previous,
)
from claimsift.llm.words import lengths_to_offsets

BLOCK_SEPARATOR = "\n\n"

# Training data limits: page count, page size, chain count and chain length.
MAX_PAGES = 300
MAX_PAGE_BYTES = 512 * 1024
MAX_CHAINS = 3000
BLOCKS_PER_CHAIN = 32

# Regularization targets, keyed by (feature, value). With no labelled pages they are used as is.
_PRIOR_WEIGHTS = {
    ("zone", Zone.IN_ARTICLE): 3.0,
    ("zone", Zone.BESIDE_ARTICLE): -3.0,
    ("zone", Zone.IN_FURNITURE): -3.0,
    ("under_headline", RelativePosition.OUTSIDE): -1.0,
    ("under_headline", RelativePosition.INSIDE): 1.0,
    ("under_headline", RelativePosition.WHOLE_PAGE): 1.0,
}
_BLOCKS_PER_BATCH = 8192
_CHAIN_TYPE = pa.struct(
    {"features": pa.list_(pa.int64()), "labels": pa.list_(pa.int64())}
)


def label_by_landmarks(pages_df: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Generate weak labels for ``train_extractor`` when no hand-labelled pages are available.

    Samples up to ``max_pages`` pages. If a page's markup identifies the article, ``main_text`` is
    the article text without any nested boilerplate. Otherwise it is null.
    """

    def extract_marked_article(html_batch: pa.Array) -> pa.Array:
        texts = []
        for page in map(parse_page, html_batch.to_pylist()):
            in_article = block_features(page)[:, 0] == Zone.IN_ARTICLE
            texts.append(
                BLOCK_SEPARATOR.join(b.text for b in compress(page.blocks, in_article))
            )
        return pa.array([text or None for text in texts], pa.string())

    sample_df = bounded_sample(pages_df.select("html").dropna(), max_pages)
    return stored(
        sample_df.withColumn(
            "main_text", map_texts("html", extract_marked_article, "string")
        )
    )


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
    max_chains: int = MAX_CHAINS,
) -> ChainCrf:
    """Fit the model on at most ``max_pages`` pages with ``html`` and ground-truth ``main_text``.

    Rows with a null in either column, or with HTML over ``max_page_bytes``, are skipped. Features
    are computed on the executors, and at most ``max_chains`` chains of up to ``BLOCKS_PER_CHAIN``
    blocks are collected to the driver.
    """

    def build_chains(html_batch: pa.Array, main_texts: pa.Array) -> pa.Array:
        pairs = zip(html_batch.to_pylist(), main_texts.to_pylist(), strict=True)
        return pa.array(
            [list(_build_training_chains(*pair)) for pair in pairs],
            pa.list_(_CHAIN_TYPE),
        )

    chains_udf = arrow_udf(build_chains, from_arrow_type(pa.list_(_CHAIN_TYPE)))
    non_null_df = labelled_df.select("html", "main_text").dropna()
    sample_df = bounded_sample(
        non_null_df.where(octet_length("html") <= max_page_bytes), max_pages
    )
    chains_df = sample_df.select(
        inline(chains_udf(*map(make_valid_utf8, sample_df.columns)))
    )
    table = (
        chains_df.orderBy(xxhash64("features", "labels")).limit(max_chains).toArrow()
    )

    prior = np.zeros(NUM_INDICATORS)
    for (feature, value), weight in _PRIOR_WEIGHTS.items():
        prior[INDICATOR_OFFSETS[feature] + value] = weight
    features, labels = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "labels")
    )
    features = features.reshape(-1, len(FEATURE_COLUMNS))
    linked_to_previous = same_region_as_previous(features)
    linked_to_previous[
        lengths_to_offsets(pc.list_value_length(table["labels"]).to_numpy())[:-1]
    ] = False
    return ChainCrf.fit(one_hot_encode(features), labels, linked_to_previous, prior)


def extract_main_text(
    pages_df: DataFrame, model: ChainCrf, column: str = "text"
) -> DataFrame:
    """Add ``column`` with the blocks of the full ``html`` that Viterbi decoding labels as content.

    Blocks are joined in document order, separated by a blank line. A page that is null, empty or
    has no content yields an empty string. Rows are processed independently, so duplicate rows get
    the same result and no shuffle is needed. An existing column named ``column`` is replaced, and
    all other columns pass through.
    """

    def predict_main_text(html_batch: pa.Array) -> pa.Array:
        texts = []
        for page in map(parse_page, html_batch.to_pylist()):
            features = block_features(page)
            batches = np.array_split(features, len(features) // _BLOCKS_PER_BATCH + 1)
            scores = np.concatenate(
                [one_hot_encode(batch) @ model.weights for batch in batches]
            )
            is_content = model.viterbi(scores, same_region_as_previous(features))
            texts.append(
                BLOCK_SEPARATOR.join(b.text for b in compress(page.blocks, is_content))
            )
        return pa.array(texts, pa.string())

    return pages_df.withColumn(column, map_texts("html", predict_main_text, "string"))


def _build_training_chains(
    html: str, main_text: str
) -> Iterator[dict[str, np.ndarray]]:
    block_texts = [block.text for block in parse_page(html).blocks]
    target_texts = [" ".join(part.split()) for part in main_text.split(BLOCK_SEPARATOR)]
    labels = np.zeros(len(block_texts), np.int64)
    for start, _, count in SequenceMatcher(
        None, block_texts, target_texts
    ).get_matching_blocks():
        labels[start : start + count] = 1
    for features, variant_labels in _augment_page(html, labels) if block_texts else ():
        for start in range(0, len(variant_labels), BLOCKS_PER_CHAIN):
            chain = slice(start, start + BLOCKS_PER_CHAIN)
            yield {"features": features[chain].ravel(), "labels": variant_labels[chain]}


def _augment_page(
    html: str, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a page's original features and labels, plus variants that simulate other layouts."""
    rng = np.random.default_rng(zlib.crc32(html.encode()))

    def permute_features_from(start_column: str, features: np.ndarray) -> np.ndarray:
        """Permute columns from ``start_column`` on across blocks; drop about half the ancestors."""
        start = FEATURE_COLUMNS.index(start_column)
        permuted = np.hstack(
            [features[:, :start], rng.permutation(features[:, start:])]
        )
        permuted[:, -1] &= rng.integers(2**62, size=len(features))
        return permuted

    # Mask landmarks so that the model learns to handle pages without them.
    for masked_landmarks in ((), (FURNITURE,), (ARTICLE,), (ARTICLE, FURNITURE)):
        features = block_features(parse_page(html, masked_landmarks))
        yield features, labels
        # Avoid overfitting to one site's conventions, such as articles never containing lists.
        yield permute_features_from("container_share", features), labels
        # Landmarks apply regardless of block position: an advert may interrupt the article.
        marked_indices = rng.permutation(
            np.flatnonzero(features[:, 0] != Zone.UNMARKED)
        )
        yield permute_features_from("in_core", features)[marked_indices], labels[
            marked_indices
        ]

    # Simulate a page with no containers, where a block's own tag and text are the only signals.
    flat_features = features.copy()
    flat_features[
        :, [FEATURE_COLUMNS.index("in_core"), FEATURE_COLUMNS.index("under_headline")]
    ] = RelativePosition.WHOLE_PAGE
    for name in ("container_share", "ancestors"):
        rng.shuffle(flat_features[:, FEATURE_COLUMNS.index(name)])
    yield flat_features, labels
    # Link density identifies a menu, regardless of its tags and text.
    has_links_or_is_content = (
        flat_features[:, FEATURE_COLUMNS.index("link_share")] > 0
    ) | (labels == 1)
    yield permute_features_from("words", flat_features)[
        has_links_or_is_content
    ], labels[has_links_or_is_content]
