"""Test the CLI against a store that persists between commands."""

import pytest

from labmart.cli import main
from labmart.queries import QUERIES


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
