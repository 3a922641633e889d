"""Reply classification and parsers compared with SQL statements of the same result."""

import pytest


def test_form_body_encodes_request_parameters():
    from urllib.parse import parse_qs

    from coursepulse.sources.webservice import form_body

    # The token is made up for the test.
    body = form_body("mod_assign_get_submissions",
                     {"assignmentids[0]": "7", "assignmentids[1]": "9"}, "made-up-token")
    fields = parse_qs(body.decode())
    assert fields == {"assignmentids[0]": ["7"], "assignmentids[1]": ["9"],
                      "wstoken": ["made-up-token"], "moodlewsrestformat": ["json"],
                      "wsfunction": ["mod_assign_get_submissions"]}
