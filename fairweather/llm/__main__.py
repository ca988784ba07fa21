"""Command-line entry point. See ``python -m fairweather.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from fairweather.llm import queries
from fairweather.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.document_licences,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.exact_top_scores,
    queries.approximate_neighbours,
    queries.document_token_counts,
    queries.piece_round_trip,
    queries.packing_plan,
    queries.balanced_shards,
    queries.language_model_scores,
    queries.repaired_turns,
    queries.document_proofs,
    queries.document_changes,
)

# CLI options, added only to queries that have a parameter of the same name.
OPTIONS = {
    "cache_dir": {"help": "a folder in which token counts are kept from run to run"},
    "tokenizer_dir": {
        "help": "the folder of the tokenizer files, in place of TOKENIZER_DIR"
    },
    "prior": {
        "type": float,
        "help": "the share of toxic texts in the corpus, if it is known",
    },
    "manifest_dir": {
        "help": "the folder of the corpus's manifest; document_proofs stores one if it has none"
    },
    "root": {"help": "the published root, which the stored manifest must have"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fairweather.llm", description="Apply one operator to a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("out", help="a new folder for the result, as Parquet")
        for name, parameter in inspect.signature(query).parameters.items():
            if name in OPTIONS:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", required=required, **OPTIONS[name]
                )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    out_dir = options.pop("out")
    query(build_session(), **options).write.parquet(out_dir)


if __name__ == "__main__":
    main()
