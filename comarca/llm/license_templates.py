"""Text templates for common public licences: standard notices, one-line statements and SPDX tags."""

import dataclasses


@dataclasses.dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a licence.

    `marks` holds the keywords that distinguish it from similar licences. All of them must align for a match.
    """

    license: str
    text: str
    marks: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the
Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be
misrepresented; you must not claim that you wrote the original software."""

_ECLIPSE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0"""

# Each entry is (identifier, prefix before "General Public License", version).
_GNU_FAMILY = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_gnu_templates(
    identifier: str, prefix: str, version: str
) -> list[LicenseTemplate]:
    name = f"{prefix} General Public License"
    keywords = f"GNU {prefix} {version}"
    return [
        LicenseTemplate(identifier, _GNU.format(name, version), keywords),
        LicenseTemplate(
            identifier, f"licensed under the GNU {name}, version {version}", keywords
        ),
    ]


def _build_creative_commons_templates(
    terms: str, version: str
) -> list[LicenseTemplate]:
    identifier = f"CC-{terms}-{version}"
    full_name = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    return [
        LicenseTemplate(identifier, f"licensed under {identifier}", identifier),
        LicenseTemplate(
            identifier,
            f"licensed under a Creative Commons {full_name} {version} License",
            f"{full_name} {version}",
        ),
    ]


def _build_tag_template(identifier: str) -> LicenseTemplate:
    tag = f"SPDX-License-Identifier: {identifier}"
    return LicenseTemplate(identifier, tag, tag)


_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "released under the MIT License", "MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("Zlib", _ZLIB),
    LicenseTemplate("EPL-2.0", _ECLIPSE, "Eclipse 2"),
    LicenseTemplate(
        "BSL-1.0", "Distributed under the Boost Software License, Version 1.0", "Boost"
    ),
    LicenseTemplate(
        "OFL-1.1", "licensed under the SIL Open Font License, Version 1.1", "SIL Font"
    ),
    *(
        template
        for gnu_license in _GNU_FAMILY
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        template
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(terms, version)
    ),
)
TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *map(
        _build_tag_template,
        dict.fromkeys(template.license for template in _NOTICE_TEMPLATES),
    ),
    LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
)
