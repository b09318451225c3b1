"""Command-line interface for the corpus operators. Commands read and write plain Parquet, so they can be chained."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.cli.options import Commands, Option, option, key_value_option, path
from forecourt.llm.best_fit_packing import pack_best_fit
from forecourt.llm.collocations import score_collocations, top_collocations
from forecourt.llm.conversation_trie import ConversationTrie
from forecourt.llm.decontamination import contamination, drop_contaminated
from forecourt.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.packing import MIN_PIECE_TOKENS, pack_sequences
from forecourt.llm.passage_dedup import Segmenter, remove_repeated_passages
from forecourt.llm.personal_data import find_personal_data
from forecourt.llm.phrase_counts import find_frequent_phrases
from forecourt.llm.sequences import assemble_sequences
from forecourt.llm.simhash import drop_near_duplicates, near_duplicates
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.tokens import Vocabulary
from forecourt.llm.toxicity import ToxicityModel, drop_toxic, predict_toxicity
from forecourt.llm.warc import archive_pages
from forecourt.llm.warc_chunks import CHUNK_BYTES, read_chunks
from forecourt.session import build_session
from forecourt.sources.scratch import workspace

commands = Commands()


def number(flag: str, help_text: str, default: float) -> Option:
    """Create a numeric option whose type is inferred from its default."""
    return option(
        flag, f"{help_text} (default %(default)s)", type=type(default), default=default
    )


INPUT_OPTION = path("--input", "Parquet documents with doc_id and text")
OUTPUT_OPTION = path("--output", "new folder for the result")
REPORT_OPTION = option(
    "--report",
    "write the findings on every document in place of the kept ones",
    action="store_true",
)
TOKENIZER_OPTIONS = path("--tokenizer", "tokenizers file"), option(
    "--end-id", "ends each document", type=int, required=True
)


@commands.add(INPUT_OPTION, OUTPUT_OPTION, REPORT_OPTION)
def dedup_exact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate documents that are identical apart from whitespace."""
    operator = exact_duplicates if options.report else drop_exact_duplicates
    operator(_read_documents(spark, options)).write.parquet(options.output)


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    REPORT_OPTION,
    number("--shingle-words", "words in a shingle", 3),
    number("--max-distance", "bits in which linked fingerprints may differ", 2),
)
def dedup_near(spark: SparkSession, options: Namespace) -> None:
    """Keep one document per cluster of SimHash near-duplicates."""
    operator = near_duplicates if options.report else drop_near_duplicates
    operator(
        _read_documents(spark, options), options.shingle_words, options.max_distance
    ).write.parquet(options.output)


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option(
        "--unit",
        "what is compared as a whole",
        choices=("line", "paragraph"),
        default=Segmenter.kind,
    ),
    number(
        "--min-words",
        "words below which a repeated part of a text is left alone",
        Segmenter.min_words,
    ),
    number(
        "--passage-words",
        "length from which a passage is caught anywhere; 0 for none",
        Segmenter.passage_words,
    ),
)
def dedup_passages(spark: SparkSession, options: Namespace) -> None:
    """Remove lines and passages that also occur in an earlier document."""
    segmenter = Segmenter(
        options.unit, options.min_words, options.passage_words or None
    )
    remove_repeated_passages(_read_documents(spark, options), segmenter).write.parquet(
        options.output
    )


@commands.add(
    INPUT_OPTION, OUTPUT_OPTION, number("--window-lines", "lines in a run", 3)
)
def dedup_lines(spark: SparkSession, options: Namespace) -> None:
    """Remove runs of lines that occur earlier in the corpus."""
    remove_repeated_lines(
        _read_documents(spark, options), options.window_lines
    ).write.parquet(options.output)


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    REPORT_OPTION,
    path("--benchmark", "Parquet test items with item_id and text"),
    number("--window-words", "consecutive shared words that count as a leak", 10),
)
def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that share a word n-gram with a benchmark."""
    operator = contamination if options.report else drop_contaminated
    benchmark = spark.read.parquet(options.benchmark)
    operator(
        _read_documents(spark, options), benchmark, options.window_words
    ).write.parquet(options.output)


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--seeds", "Parquet identifiers with value and kind", metavar="PATH"),
)
def list_personal_data(spark: SparkSession, options: Namespace) -> None:
    """List the PII in each document: addresses, numbers and identifiers that appear in the same contexts."""
    seeds = spark.read.parquet(options.seeds) if options.seeds else None
    find_personal_data(_read_documents(spark, options), seeds).write.parquet(
        options.output
    )


@commands.add(
    INPUT_OPTION,
    path("--labels", "Parquet labels with doc_id and toxic"),
    path("--model", "where to save it"),
)
def train_toxicity(spark: SparkSession, options: Namespace) -> None:
    """Train and calibrate the toxic and non-toxic dictionaries, then save the model."""
    ToxicityModel.fit(
        _read_documents(spark, options), spark.read.parquet(options.labels)
    ).save(spark, options.model)


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    REPORT_OPTION,
    path("--model", "saved model"),
    number("--threshold", "lowest toxic score", 0.5),
)
def filter_toxic(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that a saved model classifies as toxic."""
    docs = _read_documents(spark, options)
    model = ToxicityModel.load(spark, options.model)
    result = (
        predict_toxicity(docs, model)
        if options.report
        else drop_toxic(docs, model, options.threshold)
    )
    result.write.parquet(options.output)


@commands.add(
    path("--input", "Parquet documents with doc_id, source and text"),
    OUTPUT_OPTION,
    *TOKENIZER_OPTIONS,
    number("--length", "tokens in a sequence", 4096),
    key_value_option(
        "--share",
        "a source and its share of each sequence; the others divide the rest by size",
    ),
    number(
        "--least-piece",
        "tokens that a source saves up before it gives a piece",
        MIN_PIECE_TOKENS,
    ),
)
def pack(spark: SparkSession, options: Namespace) -> None:
    """Pack documents into sequences that each mix the sources in their target proportions."""
    vocabulary = Vocabulary(spark, options.tokenizer, options.end_id)
    shares = {source: float(share) for source, share in options.share}
    packed = pack_sequences(
        _read_documents(spark, options),
        vocabulary,
        options.length,
        shares,
        least_piece=options.least_piece,
    )
    packed.write.parquet(options.output)


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    *TOKENIZER_OPTIONS,
    number("--length", "tokens in a sequence", 1024),
)
def pack_whole(spark: SparkSession, options: Namespace) -> None:
    """Pack documents into as few sequences as possible, splitting only those that exceed the sequence length."""
    vocabulary = Vocabulary(spark, options.tokenizer, options.end_id)
    pieces = pack_best_fit(_read_documents(spark, options), vocabulary, options.length)
    assemble_sequences(pieces, options.length).write.parquet(options.output)


@commands.add(
    path("--input", "Parquet turns with conv_id, turn, role and text"), OUTPUT_OPTION
)
def build_trie(spark: SparkSession, options: Namespace) -> None:
    """Write conversations as a prefix trie (nodes and ends tables), storing each shared turn once."""
    trie = ConversationTrie.build(_read_documents(spark, options))
    trie.nodes_with_texts().write.parquet(f"{options.output}/nodes")
    trie.ends.write.parquet(f"{options.output}/ends")


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    number("--min-count", "occurrences that a phrase needs", 100),
    number("--max-words", "words in the longest phrase", 5),
    number("--top", "phrases to list per language", 2000),
)
def mine_phrases(spark: SparkSession, options: Namespace) -> None:
    """List the frequent phrases with the highest collocation scores in each language."""
    phrases = find_frequent_phrases(
        _read_documents(spark, options), options.min_count, options.max_words
    )
    top_collocations(score_collocations(phrases), options.top).write.parquet(
        options.output
    )


@commands.add(
    INPUT_OPTION, path("--output", "folder of the token files"), *TOKENIZER_OPTIONS
)
def write_tokens(spark: SparkSession, options: Namespace) -> None:
    """Write the documents' token ids to bit-packed files, ordered by doc_id."""
    write_token_files(
        _read_documents(spark, options),
        Vocabulary(spark, options.tokenizer, options.end_id),
        options.output,
    )


@commands.add(path("--input", "folder of the token files"), OUTPUT_OPTION)
def read_tokens(spark: SparkSession, options: Namespace) -> None:
    """Convert token files to a table of token ids per document."""
    read_token_files(spark, options.input).write.parquet(options.output)


@commands.add(
    path("--input", "Parquet pages with page_id, url and html"),
    path("--output", "folder of the archives"),
    number("--min-revisit-bytes", "size from which equal payloads are stored once", 0),
)
def write_warc(spark: SparkSession, options: Namespace) -> None:
    """Archive web pages as WARC."""
    archive_pages(
        _read_documents(spark, options), options.output, options.min_revisit_bytes
    )


@commands.add(
    path("--input", "folder of archives"),
    OUTPUT_OPTION,
    number("--chunk-bytes", "payload per row", CHUNK_BYTES),
)
def read_warc(spark: SparkSession, options: Namespace) -> None:
    """Convert WARC archives to a table of chunks with running digests."""
    read_chunks(spark, options.input, options.chunk_bytes).write.parquet(options.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and clean up its intermediate results."""
    parser = ArgumentParser(
        prog="forecourt.llm",
        description="Preparing a text corpus for training on Spark.",
    )
    commands.add_to(
        parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with workspace(spark):
        options.run(spark, options)


def _read_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.parquet(options.input)
