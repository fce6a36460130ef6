"""Licence texts and headers as they are published each give their own licence."""

from __future__ import annotations

import textwrap

import pytest

from hackney.llm.license_scan import SENTENCES, find_licenses

BSD = """Copyright (c) 2019, {name}
All rights reserved.

{bsd-grant}:

1. {bsd-source}.

2. {bsd-binary}.
"""
ENDORSE = """
3. Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
WARRANTY = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\".\n"
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
"""
APACHE_TITLE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/
"""
MIT = "MIT License\n\nCopyright (c) 2019 Someone\n\n{mit-grant}:\n\n{mit-condition}.\n\n{mit-warranty}.\n"


def wrapped(template: str, name: str = "the Example Foundation, Inc.") -> str:
    """The text with its sentences filled in and its paragraphs wrapped, as files have them."""
    for key, sentence in ({"name": name} | SENTENCES).items():
        template = template.replace(f"{{{key}}}", sentence)
    return "\n\n".join(textwrap.fill(part, 72, replace_whitespace=False) for part in template.split("\n\n"))


@pytest.mark.parametrize(
    ("text", "license_id"),
    [
        (wrapped(BSD + WARRANTY), "BSD-2-Clause"),
        (wrapped(BSD + ENDORSE + WARRANTY), "BSD-3-Clause"),
        (wrapped(BSD + ENDORSE + WARRANTY, "the copyright holder"), "BSD-3-Clause"),
        (wrapped(MIT), "MIT"),
        (wrapped("Copyright (c) 2019 Someone\n\n{isc-grant}.\n"), "ISC"),
        (APACHE_HEADER, "Apache-2.0"),
        (APACHE_TITLE, "Apache-2.0"),
        (wrapped("{mpl-notice}. If a copy of the MPL was not distributed with this file"), "MPL-2.0"),
        (wrapped("{gpl-free}."), "GPL-3.0-or-later"),
        (wrapped("{gpl-free-2}."), "GPL-2.0-or-later"),
        (wrapped("{lgpl-free}."), "LGPL-2.1-or-later"),
        (wrapped("{unlicense}.\n\nAnyone is free to copy"), "Unlicense"),
        ("// SPDX-License-Identifier: BSD-3-Clause\nint main() {}", "BSD-3-Clause"),
        ("# SPDX-License-Identifier: Apache-2.0\n\nimport os", "Apache-2.0"),
    ],
)
def test_published_text_gives_its_licence(text, license_id):
    assert [found["license"] for found in find_licenses(text)] == [license_id]


def test_a_name_has_bounds():
    far = "Neither the name of " + "word " * 40 + "nor the names of its contributors"
    assert find_licenses(far) == []
