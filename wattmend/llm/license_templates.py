"""Templates for the notices and grants of common licences, using the official wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. A match must contain the ``keywords``, which distinguish similar licences."""

    license: str
    text: str
    keywords: str = ""


# The grants and standard headers of permissive licences, by SPDX identifier.
_GRANT_TEMPLATES = [
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
        "Apache",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
]
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
    "Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# GNU licences as (identifier, name qualifier, version).
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]
# Other licences as (identifier, name used in one-line notices, required keywords).
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def common_templates() -> list[LicenseTemplate]:
    """Return header and one-line notice templates for common software and content licences and "All rights reserved"."""
    templates = [
        *_GRANT_TEMPLATES,
        LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
        LicenseTemplate(
            "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"
        ),
        LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    ]
    license_names = list(_LICENSE_NAMES)
    for identifier, qualifier, version in _GNU_LICENSES:
        name, keywords = (
            f"GNU {qualifier} General Public License",
            f"GNU {qualifier} {version}",
        )
        templates.append(
            LicenseTemplate(
                identifier, _GNU_HEADER.format(name=name, version=version), keywords
            )
        )
        license_names.append((identifier, f"the {name}, version {version}", keywords))
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            license_names.append(
                (
                    f"CC-{variant}-{version}",
                    f"CC {variant} {version}",
                    f"{variant} {version}",
                )
            )
            license_names.append(
                (
                    f"CC-{variant}-{version}",
                    f"a Creative Commons {full_name} {version}",
                    f"{full_name} {version}",
                )
            )
    for verb in ("Licensed", "Released", "Distributed"):
        templates += [
            LicenseTemplate(identifier, f"{verb} under {name}", keywords)
            for identifier, name, keywords in license_names
        ]
    return templates
