"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a licence. Phrases must match word for word; notices allow fuzzy matches."""

    label: str
    text: str
    is_phrase: bool = False


# Short phrases that name a licence.
BASE_PHRASES = (
    Template("mit", "under the mit license", is_phrase=True),
    Template("apache-2", "apache license version 2", is_phrase=True),
    Template("cc-by-nc", "cc by nc", is_phrase=True),
)
ADDITIONAL_PHRASES = (
    Template("agpl-3", "gnu affero general public license", is_phrase=True),
    Template("all-rights-reserved", "all rights reserved", is_phrase=True),
    Template("apache-2", "spdx license identifier apache 2", is_phrase=True),
    Template("cc-by", "cc by 4 0", is_phrase=True),
    Template("cc-by-nc", "creative commons attribution noncommercial", is_phrase=True),
    Template("cc-by-sa", "cc by sa", is_phrase=True),
    Template("cc-by-sa", "creative commons attribution sharealike", is_phrase=True),
    Template("cc0", "cc0 1 0", is_phrase=True),
    Template("gpl-2", "gnu general public license version 2", is_phrase=True),
    Template("gpl-3", "gnu general public license version 3", is_phrase=True),
    Template("lgpl", "gnu lesser general public license", is_phrase=True),
    Template("mit", "spdx license identifier mit", is_phrase=True),
)

# Standard licence notices and grants, as officially published.
_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

NOTICES = (
    Template("apache-2", _APACHE_NOTICE),
    Template("bsd-2-clause", _BSD_CLAUSES),
    Template("bsd-3-clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template("gpl-2", _GPL_NOTICE.format(2)),
    Template("gpl-3", _GPL_NOTICE.format(3)),
    Template("isc", _ISC_GRANT),
    Template("mit", _MIT_GRANT),
    Template("mpl-2", _MPL_NOTICE),
    Template("unlicense", _UNLICENSE_GRANT),
)

TEMPLATES = (*BASE_PHRASES, *ADDITIONAL_PHRASES, *NOTICES)
