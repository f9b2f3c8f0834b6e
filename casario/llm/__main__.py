"""Apply one corpus operator to a data folder and write its result as Parquet."""

import argparse

from casario.llm.queries import get_all_corpus_queries
from casario.session import build_session


def main() -> None:
    """Run the query named on the command line. Existing output is not overwritten."""
    queries = get_all_corpus_queries()
    parser = argparse.ArgumentParser(prog="python -m casario.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    arguments = parser.parse_args()
    result = queries[arguments.name](build_session(), arguments.data_dir)
    result.write.parquet(arguments.output_path)


if __name__ == "__main__":
    main()
