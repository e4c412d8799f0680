"""Distinguish errors caused by a SQL statement or its values from infrastructure failures."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from martflow.plans.statement import QuotedPlaceholderError, UnboundParameterError

# Matches messages with these SQLSTATE classes: feature not supported, cardinality violation, data
# exception, syntax or access rule violation, and errors raised explicitly by the statement.
STATEMENT_ERROR_PATTERN = re.compile(
    r"\[[A-Z_.0-9]+\] .*SQLSTATE: (?:0A|21|22|42|P0)\w{3}"
)


@contextmanager
def on_statement_error() -> Iterator[list[str]]:
    """Suppress an error caused by a SQL statement and append its message to the yielded list.

    Other errors, such as a full disk, an unreadable file or a lost executor, propagate.
    """
    messages: list[str] = []
    try:
        yield messages
    except (AnalysisException, QuotedPlaceholderError, UnboundParameterError) as error:
        messages.append(str(error).strip().partition("\n")[0])
    except (PySparkException, Py4JJavaError) as error:
        if not (error_match := STATEMENT_ERROR_PATTERN.search(str(error))):
            raise
        messages.append(error_match[0])
