"""Public licence names and standard notices used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

import textwrap

UNKNOWN = "unknown"
NO_LICENCE = "none"
# Notices are often line-wrapped, so full lines wrapped at these widths are also used as training examples.
LINE_WIDTHS = (60, 70, 80)

# Common names for each licence family, including SPDX identifiers.
LICENCE_NAMES = {
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "MIT": (
        "the MIT License",
        "the MIT Licence",
        "an MIT-style license",
        "the Expat License",
    ),
    "BSD": (
        "the BSD License",
        "a BSD-style license",
        "the New BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPL v2",
        "GPL v3",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0",
        "the CC0 Public Domain Dedication",
        "Creative Commons Zero",
        "the Unlicense",
    ),
    "proprietary": ("a proprietary license", "a commercial license agreement"),
}

# Excerpts from the licence texts and their standard notices.
NOTICES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Licences outside the families above, used as training examples for the unknown class.
OTHER_LICENCE_NAMES = (
    "the Eclipse Public License 2.0",
    "the European Union Public Licence",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Open Government Licence v3.0",
    "the GNU Free Documentation License",
    "the Open Database License",
    "the SIL Open Font License",
    "the zlib License",
    "the ISC License",
    "a custom license",
)

# Format strings for licence statements; the placeholder takes a licence name.
PHRASINGS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}, version 3 or later.",
    "Use of this source code is governed by {}.",
    "Content is published under {} unless otherwise noted.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Sentences that use licence vocabulary but are not licence statements.
HARD_NEGATIVES = (
    "She renewed her driving license in March.",
    "The restaurant is licensed to sell wine.",
    "He studied physics at MIT.",
    "The Apache server was released last year, and version 2.0 is faster.",
    "The general public is not allowed under the bridge.",
    "All seats are reserved, and members have equal rights.",
    "The House of Commons debated creative work.",
    "The prisoner was released under guard.",
    "This work is published by the author, with source code in the appendix.",
    "Mozilla and GNU software runs on BSD.",
    "The domain name of this project is public.",
)


def labelled_statements() -> dict[str, list[str]]:
    """Return example statements by class. ``NO_LICENCE`` is always the first class."""
    statements = {NO_LICENCE: list(HARD_NEGATIVES)}
    for family, names in {UNKNOWN: OTHER_LICENCE_NAMES, **LICENCE_NAMES}.items():
        declarations = [
            phrasing.format(name) for name in names for phrasing in PHRASINGS
        ]
        notices = list(NOTICES.get(family, ()))
        lines = (
            line
            for notice in notices
            for width in LINE_WIDTHS
            for line in textwrap.wrap(notice, width)[:-1]
        )
        statements[family] = [*declarations, *notices * len(PHRASINGS), *lines]
    return statements


def templates() -> dict[str, list[str]]:
    """Return the names and notices used to confirm a prediction, keyed by licence family."""
    return {
        family: [*names, *NOTICES.get(family, ())]
        for family, names in LICENCE_NAMES.items()
    }
