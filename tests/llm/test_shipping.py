"""Executors need no copy of the package."""

import pickle
import subprocess
import sys
from unittest import mock

from skyledger.llm.shipping import broadcast_with_code
from skyledger.llm.url_filter import BLOCK, UrlRule, RuleTrie

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["skyledger"] = None
print(pickle.load(sys.stdin.buffer).match("a.net", "/").name)
"""


def test_a_broadcast_object_works_where_the_package_cannot_be_imported():
    session = mock.Mock(sparkContext=mock.Mock(broadcast=pickle.dumps))
    sent = broadcast_with_code(session, RuleTrie([UrlRule(BLOCK, "net", "/")]))
    printed = subprocess.check_output(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT], input=sent
    )
    assert printed.strip() == b"net/"
