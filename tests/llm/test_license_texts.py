"""Licences stated by source headers, SPDX lines, licence texts and sentences."""

import pytest

from foodlens.llm.license_scan import NOTICES, THRESHOLD, Notices

GPL = """# Copyright (C) 2020 the authors
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {0}General Public License as published by
# the Free Software Foundation, either version {1} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
import os
"""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice.
 * Redistributions in binary form must reproduce the above copyright notice.
"""


@pytest.mark.parametrize("text,want", [
    (GPL.format("", 3), "GPL-3.0"), (GPL.format("", 2), "GPL-2.0"), (GPL.format("Lesser ", 3), "LGPL-3.0"),
    (GPL.format("Lesser ", "2.1"), "LGPL-2.1"), (GPL.format("Affero ", 3), "AGPL-3.0"),
    ("// SPDX-License-Identifier: MIT\ncode", "MIT"), ("/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0"),
    ("# SPDX-License-Identifier: gpl-2.0-or-later WITH Classpath-exception-2.0", "GPL-2.0"), ("# SPDX-License-Identifier: Zlib", "Zlib"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
    ("These photos were taken in spring near the lake and show birds of many kinds. Licensed under CC BY-NC 4.0. "
     "Please write to the address below if you would like to have larger prints of them.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 License.", "CC-BY-3.0"), ("Licensed under CC BY 2.5.", "CC-BY-2.5"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"), ("Apache License, Version 1.1", "Apache-1.1"), (BSD, "BSD-2-Clause"),
    (BSD + " * Neither the name of the copyright holder nor the names of its contributors may be used to endorse products.", "BSD-3-Clause"),
    ("This program is not released under the MIT License.", None), ("Boost Software License - Version 1.0 - August 17th, 2003", "BSL-1.0"),
    ("Eclipse Public License - v 1.0", "EPL-1.0"), ("Licensed under the EUPL, Version 1.1.", "EUPL-1.1"),
    ("MIT", None), ("GNU General Public License", None), ("He studied at MIT. The licence was granted later.", None),
    ("Files name their licence as SPDX-License-Identifier: see below", None), ("Free software is popular. Version 3 is out.", None),
    ("Creative Commons", None), ("The public domain", None), ("Mit Software.", None), ("To the and or of the, to any and in the.", None), ("." * 200_000 + " " * 200_000, None)])
def test_license_of_a_text(text, want):
    found = Notices(NOTICES, THRESHOLD).best(text)
    assert (found and found[0]) == want, found


def test_every_notice_states_its_own_license():
    known = Notices(NOTICES, THRESHOLD)
    assert [known.best(text) for _, text in NOTICES] == [(name, 1.0) for name, _ in NOTICES]
