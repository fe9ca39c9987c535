"""Text templates for common license notices. Braces mark the required key phrases."""

import re
from dataclasses import dataclass

from webvane.llm.columns import WORD_PATTERN


@dataclass(frozen=True)
class Template:
    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The key phrases as (offset into `words`, phrase words) pairs."""
        matches = re.finditer(r"\{(.*?)\}", self.text)
        return [
            (len(_tokenize(self.text[: match.start()])), _tokenize(match[1]))
            for match in matches
        ]


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Short phrases that identify a license regardless of context.
MENTION_TEMPLATES = (
    Template("mit", "{under the MIT License}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

# Excerpts from published license texts, standard notices and SPDX identifiers.
NOTICE_TEMPLATES = (
    Template("all-rights-reserved", "{All rights reserved}"),
    Template("agpl-3", "the {GNU Affero General Public License}"),
    Template("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("apache-2", "www.{apache.org/licenses/LICENSE-2.0}"),
    Template("boost-1", "Distributed under the {Boost Software License}, Version 1.0"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template("cc-by", "{CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("epl", "under the terms of the {Eclipse Public License}"),
    Template("gpl-2", "under the {GNU General Public License}, {version 2}"),
    Template(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the "
        "Free Software Foundation; either {version 2} of the License",
    ),
    Template("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-3", "under the {GNU General Public License}, {version 3}"),
    Template(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the "
        "Free Software Foundation, either {version 3} of the License",
    ),
    Template("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("lgpl", "the {GNU Lesser General Public License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), {to deal in the Software} "
        "without restriction",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("mpl-2", "the terms of the {Mozilla Public License}, v. {2.0}"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    Template(
        "zlib",
        "{The origin of this software must not be misrepresented}; you must not claim that you "
        "wrote the original software",
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES
