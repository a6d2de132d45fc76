"""Text templates for detecting common licences. SPDX identifiers are used where available."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


@dataclass(frozen=True)
class Template:
    """A licence's full text, its standard notice or its name."""

    license_id: str
    category: str
    text: str


# Official licence texts and notices, excluding the lines that name a copyright holder.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_2_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3_TEXT = f"""{BSD_2_TEXT}
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Short name, full name and versions.
GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
# Creative Commons conditions, their valid combinations, and licence versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")

_STANDALONE_LICENSES = (
    (
        "MIT",
        PERMISSIVE,
        (MIT_TEXT, "MIT License", "License: MIT", "SPDX-License-Identifier: MIT"),
    ),
    ("ISC", PERMISSIVE, (ISC_TEXT, "ISC License", "SPDX-License-Identifier: ISC")),
    ("BSD-2-Clause", PERMISSIVE, (BSD_2_TEXT, "BSD 2-Clause")),
    ("BSD-3-Clause", PERMISSIVE, (BSD_3_TEXT, "BSD 3-Clause")),
    (
        "Apache-2.0",
        PERMISSIVE,
        (APACHE_NOTICE, "Apache License, Version 2.0", "Apache-2.0"),
    ),
    ("Unlicense", PERMISSIVE, (UNLICENSE_TEXT, "The Unlicense")),
    ("CC0-1.0", PERMISSIVE, ("CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0")),
    (
        "MPL-2.0",
        COPYLEFT,
        (
            MOZILLA_NOTICE,
            "Mozilla Public License 2.0",
            "SPDX-License-Identifier: MPL-2.0",
        ),
    ),
    ("LicenseRef-All-Rights-Reserved", RESTRICTED, ("All rights reserved",)),
)


def _build_gnu_templates() -> Iterator[Template]:
    for short_name, name, versions in GNU_LICENSES:
        yield Template(f"LicenseRef-{short_name}", COPYLEFT, name)
        for version in versions:
            license_id = f"{short_name}-{version}"
            notice = GNU_NOTICE.format(name=name, version=version)
            for text in (
                notice,
                f"{name} {version}",
                f"GNU {license_id}",
                f"SPDX-License-Identifier: {license_id}",
            ):
                yield Template(license_id, COPYLEFT, text)


def _build_creative_commons_templates() -> Iterator[Template]:
    for terms in CC_LICENSES:
        category = (
            RESTRICTED
            if "NC" in terms or "ND" in terms
            else COPYLEFT if "SA" in terms else PERMISSIVE
        )
        for version in CC_VERSIONS:
            for name in (
                f"CC {terms}",
                "Creative Commons " + "-".join(map(CC_TERMS.get, terms.split("-"))),
            ):
                yield Template(f"CC-{terms}-{version}", category, f"{name} {version}")


TEMPLATES = (
    *(
        Template(license_id, category, text)
        for license_id, category, texts in _STANDALONE_LICENSES
        for text in texts
    ),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
)
