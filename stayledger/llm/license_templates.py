"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to match, with `required` phrases that distinguish it from similar licenses."""

    license: str
    wording: str
    required: Sequence[str] = ()


# License names used in one-line notices, such as "Released under the MIT License".
NOTICE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "MPL-1.1": ["the Mozilla Public License 1.1"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
}

# Creative Commons license abbreviations and their full names.
CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The variant, version and date in the title of each GNU license.
GNU_EDITIONS = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License"
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Titles and short statements, which must match verbatim.
LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# License grant passages, with any phrases that a match must contain.
LICENSE_PASSAGES = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        ["Apache License, Version 2.0"],
    ),
    (
        "Artistic-1.0-Perl",
        'The "Artistic License" Preamble The intent of this document is to state the conditions '
        "under which a Package may be copied, such that the Copyright Holder maintains some "
        "semblance of artistic control",
    ),
    ("BSD-2-Clause", BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        ["endorse or promote"],
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License.',
        ["Mozilla Public License Version 1.1"],
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ["Mozilla Public License, v. 2.0"],
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
]


def build_standard_templates() -> list[LicenseTemplate]:
    """Build fuzzy-match templates for passages, and exact ones for titles, notices and SPDX tags."""
    passages, verbatim = [
        LicenseTemplate(*passage) for passage in LICENSE_PASSAGES
    ], list(LICENSE_TITLES.items())
    for license_id, (variant, version, date) in GNU_EDITIONS.items():
        required = f"GNU {variant} Public License", f"either version {version}"
        passages.append(
            LicenseTemplate(license_id, GNU_HEADER.format(variant, version), required)
        )
        verbatim.append(
            (license_id, f"GNU {variant} Public License Version {version}, {date}")
        )
    for license_id, names in NOTICE_NAMES.items():
        for name in names:
            verbatim += [
                (license_id, f"under {name}"),
                (license_id, f"terms of {name}"),
            ]
    for abbreviation, full_name in CREATIVE_COMMONS_NAMES.items():
        for version in ("3.0", "4.0"):
            wordings = (
                f"CC {abbreviation} {version}",
                f"Creative Commons {full_name} {version}",
            )
            verbatim += [
                (f"CC-{abbreviation}-{version}", wording) for wording in wordings
            ]
    spdx_ids = sorted(
        {
            license_id
            for license_id, *_ in passages + verbatim
            if not license_id.startswith("LicenseRef")
        }
    )
    verbatim += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in spdx_ids
    ]
    return passages + [
        LicenseTemplate(license_id, wording, [wording])
        for license_id, wording in verbatim
    ]
