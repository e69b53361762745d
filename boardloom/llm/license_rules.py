"""Signatures of licences, for texts in lower case whose words are set apart by single blanks.

``NAMES`` gives, for each licence, a word or phrase that every mention
contains and a regular expression for its name. ``TEXTS`` and ``MORE_TEXTS``
hold sentences that occur in the licences themselves and in their notices.
Rules for grants and for identifier lines follow from the names. In names,
"license" stands for "licence" too.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: ``pattern`` is tried only on texts that contain ``keyword``; low ``priority`` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


V = r"(?: version| v)?"
NAMES = {
    "0bsd": ("bsd", r"(?:0bsd|zero clause bsd)(?: license)?"),
    "afl-3.0": ("academic free", r"academic free license(?: v(?:ersion)? ?3(?: 0)?)?"),
    "agpl": ("affero", r"(?:gnu )?affero general public license"),
    "agpl-3.0": ("affero", rf"(?:gnu )?affero general public license{V} ?3(?: 0)?"),
    "apache": ("apache", r"apache (?:software )?license"),
    "apache-1.1": ("apache", rf"apache (?:software )?license{V} ?1 1"),
    "apache-2.0": ("apache", rf"apache (?:(?:software )?license{V} ?)?2(?: 0)?(?: license)?"),
    "artistic": ("artistic", r"(?:perl )?artistic license"),
    "artistic-2.0": ("artistic", rf"artistic license{V} ?2(?: 0)?"),
    "bsd": ("bsd", r"bsd(?: style)? license"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)(?: license)?"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    "bsl-1.0": ("boost", r"boost software license(?: v(?:ersion)? ?1(?: 0)?)?"),
    "busl-1.1": ("business source", r"business source license(?: (?:version )?1 1)?"),
    "cc-by": ("cc by", r"cc by [1-4] \d"),
    "cc-by-nc": ("cc by nc", r"cc by nc [1-4] \d"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd [1-4] \d"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa [1-4] \d"),
    "cc-by-nd": ("cc by nd", r"cc by nd [1-4] \d"),
    "cc-by-sa": ("cc by sa", r"cc by sa [1-4] \d"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cddl-1.0": ("common development", r"common development and distribution license(?: (?:version )?1 0)?"),
    "cecill": ("cecill", r"cecill(?: [abc])?(?: (?:free software )?license)?"),
    "cpl-1.0": ("common public", r"common public license(?: (?:version )?1 0)?"),
    "creative-commons": ("creative commons",
                         r"creative commons(?! (?:attribution|by|zero|cc0) )(?: [a-z0-9]+){0,6} license"),
    "ecl-2.0": ("educational community", r"educational community license(?: (?:version )?2 0)?"),
    "epl": ("eclipse", r"eclipse public license"),
    "epl-1.0": ("eclipse", rf"eclipse public license{V} ?1(?: 0)?"),
    "epl-2.0": ("eclipse", rf"eclipse public license{V} ?2(?: 0)?"),
    "eupl": ("european union", r"european union public licen[cs]e(?: v(?:ersion)? ?1 [0-2])?"),
    "gfdl": ("free documentation", r"(?:gnu )?free documentation license"),
    "gpl": ("general public", r"(?:gnu )?general public license"),
    "gpl-2.0": ("general public", rf"(?:gnu )?general public license{V} ?2(?: 0)?"),
    "gpl-3.0": ("general public", rf"(?:gnu )?general public license{V} ?3(?: 0)?"),
    "hpnd": ("historical permission", r"historical permission notice and disclaimer"),
    "ipl-1.0": ("ibm public", r"ibm public license(?: (?:version )?1 0)?"),
    "isc": ("isc", r"isc license"),
    "lgpl": ("general public", r"(?:gnu )?(?:lesser|library) general public license"),
    "lgpl-2.1": ("general public", rf"(?:gnu )?lesser general public license{V} ?2 1"),
    "lgpl-3.0": ("general public", rf"(?:gnu )?lesser general public license{V} ?3(?: 0)?"),
    "lppl": ("latex project", r"latex project public license"),
    "mit": ("mit", r"mit license"),
    "mit-0": ("mit", r"mit no attribution(?: license)?"),
    "mpl": ("mozilla", r"mozilla public license"),
    "mpl-1.1": ("mozilla", rf"mozilla public license{V} ?1 1"),
    "mpl-2.0": ("mozilla", rf"mozilla public license{V} ?2(?: 0)?"),
    "ms-pl": ("microsoft public", r"microsoft public license"),
    "ms-rl": ("microsoft reciprocal", r"microsoft reciprocal license"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)? license"),
    "odbl": ("database", r"open (?:data commons open )?database license"),
    "ofl-1.1": ("open font", r"(?:sil )?open font license(?: (?:version )?1 1)?"),
    "ogl": ("open government", r"open government licen[cs]e(?: v(?:ersion)? ?[1-3](?: 0)?)?"),
    "openssl": ("openssl", r"openssl license"),
    "osl-3.0": ("open software", r"open software license(?: (?:version )?3 0)?"),
    "php-3.01": ("php", r"php license(?: (?:version )?3 01)?"),
    "postgresql": ("postgresql", r"postgresql licen[cs]e"),
    "psf-2.0": ("python", r"python software foundation license(?: (?:version )?2)?"),
    "public-domain": ("public domain", r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    "ruby": ("ruby", r"ruby license"),
    "sspl-1.0": ("server side", r"server side public license(?: (?:version )?1)?"),
    "unlicense": ("unlicen", r"(?:the )?unlicense"),
    "upl-1.0": ("universal permissive", r"universal permissive license(?: (?:version )?1 0)?"),
    "vim": ("vim", r"vim license"),
    "w3c": ("w3c", r"w3c software (?:notice and|and document) license"),
    "wtfpl": ("what the", r"do what the [a-z]+ you want to public license"),
    "zlib": ("zlib", r"zlib(?: libpng)? license"),
    "zpl-2.1": ("zope", r"zope public license(?: (?:version )?2 1)?"),
    "aal": ("attribution assurance", r"attribution assurance license"),
    "afl-1.1": ("academic free", rf"academic free license{V} ?1 1"),
    "afl-1.2": ("academic free", rf"academic free license{V} ?1 2"),
    "afl-2.0": ("academic free", rf"academic free license{V} ?2 0"),
    "afl-2.1": ("academic free", rf"academic free license{V} ?2 1"),
    "aladdin": ("aladdin", r"aladdin free public license"),
    "apache-1.0": ("apache", rf"apache (?:software )?license{V} ?1 0"),
    "apl-1.0": ("adaptive public", r"adaptive public license(?: (?:version )?1 0)?"),
    "apsl": ("apple public", r"apple public source license"),
    "apsl-1.2": ("apple public", rf"apple public source license{V} ?1 2"),
    "apsl-2.0": ("apple public", rf"apple public source license{V} ?2(?: 0)?"),
    "artistic-1.0": ("artistic", rf"artistic license{V} ?1(?: 0)?"),
    "beerware": ("beer", r"beer ?ware license"),
    "bittorrent-1.1": ("bittorrent", r"bittorrent open source license(?: (?:version )?1 1)?"),
    "blueoak-1.0.0": ("blue oak", r"blue oak model license(?: (?:version )?1 0 0)?"),
    "bsd-1-clause": ("bsd", r"(?:bsd 1 clause|1 clause bsd)(?: license)?"),
    "bsd-2-clause-patent": ("bsd", r"bsd (?:2 clause )?(?:plus|and) patent(?: license)?"),
    "bsd-3-clause-clear": ("clear bsd", r"clear bsd(?: license)?"),
    "bsd-source-code": ("bsd", r"bsd source code attribution(?: license)?"),
    "cal-1.0": ("cryptographic autonomy", r"cryptographic autonomy license(?: (?:version )?1 0)?"),
    "catosl-1.1": ("computer associates", r"computer associates trusted open source license(?: (?:version )?1 1)?"),
    "cc-pdm-1.0": ("public domain mark", r"(?:creative commons )?public domain mark(?: 1 0)?"),
    "cddl-1.1": ("common development", rf"common development and distribution license{V} ?1 1"),
    "cdla-permissive-1.0": ("community data", rf"community data license agreement permissive{V} ?1(?: 0)?"),
    "cdla-permissive-2.0": ("community data", rf"community data license agreement permissive{V} ?2(?: 0)?"),
    "cdla-sharing-1.0": ("community data", r"community data license agreement sharing(?: (?:version )?1 0)?"),
    "cern-ohl": ("cern open", r"cern open hardware license"),
    "cern-ohl-p-2.0": ("cern open", r"cern open hardware license(?: version 2)? permissive"),
    "cern-ohl-s-2.0": ("cern open", r"cern open hardware license(?: version 2)? strongly reciprocal"),
    "cern-ohl-w-2.0": ("cern open", r"cern open hardware license(?: version 2)? weakly reciprocal"),
    "clartistic": ("clarified artistic", r"clarified artistic license"),
    "cnri-python": ("cnri", r"cnri (?:open source )?(?:python )?license(?: agreement)?"),
    "condor-1.1": ("condor", r"condor public license(?: (?:version )?1 1)?"),
    "cpal-1.0": ("common public attribution", r"common public attribution license(?: (?:version )?1 0)?"),
    "cpol-1.02": ("code project", r"code project open license(?: (?:version )?1 02)?"),
    "cua-opl-1.0": ("cua office", r"cua office public license(?: (?:version )?1 0)?"),
    "curl": ("curl", r"curl license"),
    "d-fsl-1.0": ("german free", r"german free software license"),
    "ecl-1.0": ("educational community", rf"educational community license{V} ?1(?: 0)?"),
    "efl-2.0": ("eiffel forum", r"eiffel forum license(?: (?:version )?2(?: 0)?)?"),
    "elastic-2.0": ("elastic", r"elastic license(?: (?:version |v)?2(?: 0)?)?"),
    "entessa": ("entessa", r"entessa public license"),
    "eudatagrid": ("eu datagrid", r"eu datagrid software license"),
    "eupl-1.1": ("european union", rf"european union public license{V} ?1 1"),
    "eupl-1.2": ("european union", rf"european union public license{V} ?1 2"),
    "fair": ("fair", r"fair license"),
    "frameworx-1.0": ("frameworx", r"frameworx open license(?: (?:version )?1 0)?"),
    "free-art-1.3": ("free art", r"free art license(?: (?:version )?1 [23])?"),
    "ftl": ("freetype", r"freetype (?:project )?license"),
    "gfdl-1.1": ("free documentation", rf"(?:gnu )?free documentation license{V} ?1 1"),
    "gfdl-1.2": ("free documentation", rf"(?:gnu )?free documentation license{V} ?1 2"),
    "gfdl-1.3": ("free documentation", rf"(?:gnu )?free documentation license{V} ?1 3"),
    "gpl-1.0": ("general public", rf"(?:gnu )?general public license{V} ?1(?: 0)?"),
    "icu": ("icu", r"icu license"),
    "ijg": ("jpeg group", r"independent jpeg group license"),
    "imagemagick": ("imagemagick", r"imagemagick license"),
    "info-zip": ("info zip", r"info zip license"),
    "intel": ("intel", r"intel open source license"),
    "ipa": ("ipa font", r"ipa font license"),
    "jpl": ("jabber", r"jabber open source license"),
    "json": ("json", r"json license"),
    "lal-1.3": ("licence art libre", r"licence art libre(?: 1 [23])?"),
    "lgpl-2.0": ("general public", rf"(?:gnu )?(?:library|lesser) general public license{V} ?2(?: 0)?"),
    "libpng-2.0": ("png reference", r"png reference library license(?: version 2)?"),
    "libtiff": ("libtiff", r"libtiff license"),
    "liliq-p-1.1": ("libre du qu", r"licence libre du qu[^ ]+bec permissive"),
    "llama-community": ("llama", r"llama(?: [234](?: [1-3])?)? community license(?: agreement)?"),
    "lpl-1.02": ("lucent", r"lucent public license(?: (?:version )?1 (?:0|02))?"),
    "miros": ("miros", r"miros license"),
    "motosoto": ("motosoto", r"motosoto open source license"),
    "mpl-1.0": ("mozilla", rf"mozilla public license{V} ?1 0"),
    "ms-lpl": ("microsoft limited", r"microsoft limited public license"),
    "mulanpsl-2.0": ("mulan", r"mulan permissive software license(?: v(?:ersion )?2)?"),
    "multics": ("multics", r"multics license"),
    "nasa-1.3": ("nasa open", r"nasa open source agreement(?: (?:version )?1 3)?"),
    "naumen": ("naumen", r"naumen public license"),
    "netcdf": ("netcdf", r"netcdf license"),
    "ngpl": ("nethack", r"nethack general public license"),
    "nokia": ("nokia", r"nokia open source license"),
    "npl-1.1": ("netscape", r"netscape public license(?: (?:version )?1 [01])?"),
    "nposl-3.0": ("non profit open", r"non profit open software license(?: (?:version )?3 0)?"),
    "ntp": ("ntp", r"ntp license"),
    "oclc-2.0": ("oclc", r"oclc research public license(?: (?:version )?2 0)?"),
    "odc-by-1.0": ("open data commons", r"open data commons attribution license(?: (?:version |v)?1 0)?"),
    "ogtsl": ("open group", r"open group test suite license"),
    "oldap-2.8": ("openldap", r"openldap public license(?: (?:version )?2 8)?"),
    "opl-1.0": ("open publication", r"open publication license(?: (?:version |v)?1 0)?"),
    "oset-pl-2.1": ("oset", r"oset (?:foundation )?public license(?: (?:version )?2 1)?"),
    "osl-1.0": ("open software", rf"open software license{V} ?1 0"),
    "osl-2.0": ("open software", rf"open software license{V} ?2 0"),
    "osl-2.1": ("open software", rf"open software license{V} ?2 1"),
    "parity-7.0.0": ("parity public", r"parity public license(?: 7 0 0)?"),
    "pddl-1.0": ("public domain dedication", r"(?:open data commons )?public domain dedication and license"),
    "php-3.0": ("php", rf"php license{V} ?3 0"),
    "polyform-noncommercial-1.0.0": ("polyform", r"polyform noncommercial license(?: 1 0 0)?"),
    "polyform-shield-1.0.0": ("polyform", r"polyform shield license(?: 1 0 0)?"),
    "polyform-small-business-1.0.0": ("polyform", r"polyform small business license(?: 1 0 0)?"),
    "prosperity-3.0.0": ("prosperity", r"prosperity public license(?: 3 0 0)?"),
    "qpl-1.0": ("q public", r"q public license(?: (?:version )?1 0)?"),
    "openrail": ("rail", r"(?:creativeml |bigscience |bigcode )?(?:open ?)?rail(?: ?\+?\+?)?(?: m)? license"),
    "rpl-1.1": ("reciprocal public", rf"reciprocal public license{V} ?1 1"),
    "rpl-1.5": ("reciprocal public", r"reciprocal public license(?: (?:version )?1 5)?"),
    "rpsl-1.0": ("realnetworks", r"realnetworks public source license(?: (?:version |v)?1 0)?"),
    "rscpl": ("ricoh", r"ricoh source code public license"),
    "sgi-b-2.0": ("sgi free", r"sgi free software license b(?: (?:version )?2 0)?"),
    "simpl-2.0": ("simple public", r"simple public license(?: 2 0)?"),
    "sissl": ("sun industry", r"sun industry standards source license"),
    "sleepycat": ("sleepycat", r"sleepycat license"),
    "spl-1.0": ("sun public", r"sun public license(?: (?:version )?1 0)?"),
    "tcl": ("tcl", r"tcl(?: tk)? license"),
    "ubuntu-font-1.0": ("ubuntu font", r"ubuntu font license(?: (?:version )?1 0)?"),
    "ucl-1.0": ("upstream compatibility", r"upstream compatibility license(?: (?:version |v)?1 0)?"),
    "unicode": ("unicode", r"unicode(?: data files and software)? license(?: (?:agreement|v3))?"),
    "vostrom": ("vostrom", r"vostrom public license"),
    "vsl-1.0": ("vovida", r"vovida software license(?: (?:version |v)?1 0)?"),
    "watcom-1.0": ("watcom", r"(?:sybase open )?watcom public license(?: (?:version )?1 0)?"),
    "wxwindows": ("wxwindows", r"wxwindows library license"),
    "xfree86-1.1": ("xfree86", r"xfree86 license(?: (?:version )?1 1)?"),
    "xnet": ("x net", r"x net license"),
    "ypl-1.1": ("yahoo", r"yahoo public license(?: (?:version )?1 [01])?"),
    "zpl-2.0": ("zope", rf"zope public license{V} ?2 0"),
}
#: What may follow the name of a Creative Commons licence.
CC = r"(?: [1-4] \d)?(?: (?:international|unported|generic|igo))?(?:(?: [a-z]+)? (?:public )?license)?"
NC, ND, SA = r"non ?commercial", r"no ?deriv(?:ative)?s?(?: works)?", r"share ?alike"
#: Other names that some of them go by.
OTHER_NAMES = [
    ("agpl", "agpl", r"(?:gnu )?agpl(?: ?v? ?3(?: 0)?)?"),
    ("apache-2.0", "apache", r"apache(?: software)? v(?:ersion )?2(?: 0)?(?: license)?"),
    ("apache-2.0", "asl", r"asl ?2(?: 0)? license"),
    ("artistic", "perl", r"same terms as perl(?: [56])? itself(?: license)?"),
    ("bsd", "berkeley", r"berkeley software distribution license"),
    ("bsd-2-clause", "bsd", r"(?:two clause bsd|bsd two clause)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:three clause bsd|bsd three clause|bsd new)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:four clause bsd|bsd four clause|old bsd)(?: license)?"),
    ("bsl-1.0", "boost", r"boost license(?: (?:version )?1 0)?"),
    ("cc-by", "creative commons", rf"creative commons (?:attribution|by){CC}"),
    ("cc-by-nc", "creative commons", rf"creative commons (?:attribution {NC}|by nc){CC}"),
    ("cc-by-nc-nd", "creative commons", rf"creative commons (?:attribution {NC} {ND}|by nc nd){CC}"),
    ("cc-by-nc-sa", "creative commons", rf"creative commons (?:attribution {NC} {SA}|by nc sa){CC}"),
    ("cc-by-nd", "creative commons", rf"creative commons (?:attribution {ND}|by nd){CC}"),
    ("cc-by-sa", "creative commons", rf"creative commons (?:attribution {SA}|by sa){CC}"),
    ("cc0-1.0", "creative commons", r"creative commons (?:cc0|zero)(?: v?1 0)?(?: universal)?(?: (?:public )?license)?"),
    ("cc0-1.0", "cc0", r"cc0 public domain dedication"),
    ("eupl", "eupl", r"eupl(?: ?v? ?1 [0-2])? license"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: ?v? ?1 [1-3])? license"),
    ("gfdl", "gnu fdl", r"gnu fdl(?: license)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: ?v? ?[1-3](?: 0)?)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl version [1-3](?: 0)?(?: or (?:later|newer))?"),
    ("gpl", "gnu public", r"gnu public license"),
    ("hpnd", "hpnd", r"hpnd license"),
    ("isc", "internet s", r"internet (?:systems|software) consortium license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v? ?[23](?: [01])?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl version [23](?: [01])?(?: or (?:later|newer))?"),
    ("lgpl", "gnu l", r"gnu (?:lesser|library) public license"),
    ("mit", "licen", r"(?:expat|x11) license"),
    ("mit", "mit", r"mit (?:expat|x11|x|style|open source|software) license"),
    ("mit", "massachusetts", r"massachusetts institute of technology license"),
    ("mpl", "mpl", r"mpl(?: ?v? ?[12] [01])"),
    ("ms-pl", "ms pl", r"ms pl license"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: (?:version )?1 1)? license"),
    ("psf-2.0", "psf", r"psf license(?: agreement)?"),
    ("public-domain", "public domain", r"(?:dedicate|dedicates|release|releases|place|places) "
                                       r"(?:this|the|it|all)(?: [a-z]+){0,4} (?:in|into|to) the public domain"),
    ("wtfpl", "wtfpl", r"wtfpl(?: (?:version )?2)? license"),
    ("zlib", "zlib", r"zlib png license"),
]
#: Names that mean a licence only where something is said to be under it.
SHORT_NAMES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl-3.0", "afl", r"afl(?: ?v? ?3 0)?"),
    ("apache", "apache", r"apache"),
    ("artistic", "artistic", r"(?:perl artistic|artistic [12](?: 0)?)"),
    ("bsd", "bsd", r"bsd"),
    ("bsl-1.0", "boost", r"boost(?: software)? 1(?: 0)?"),
    ("busl-1.1", "busl", r"busl(?: 1 1)?"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cddl-1.0", "cddl", r"cddl(?: ?v? ?1 0)?"),
    ("creative-commons", "creative commons", r"creative commons"),
    ("epl", "epl", r"epl"),
    ("epl-1.0", "epl", r"epl ?v? ?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl ?v? ?2(?: 0)?"),
    ("eupl", "eupl", r"eupl(?: ?v? ?1 [0-2])?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: ?v? ?1 [1-3])?"),
    ("isc", "isc", r"isc"),
    ("lppl", "lppl", r"lppl(?: ?v? ?1 3[abc]?)?"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mpl", "mpl", r"mpl"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ncsa", "ncsa", r"ncsa"),
    ("odbl", "odbl", r"odbl(?: ?v? ?1 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: ?v? ?1 1)?"),
    ("osl-3.0", "osl", r"osl(?: ?v? ?3 0)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("sspl-1.0", "sspl", r"sspl(?: ?v? ?1(?: 0)?)?"),
    ("upl-1.0", "upl", r"upl(?: ?v? ?1 0)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
]
#: Sentences of the licences themselves; the keyword stands there or close by.
TEXTS = {
    "apache-2.0": ("apache", r"you may not use this file except in compliance with the license"),
    "bsd": ("redistribution", r"redistribution and use in source and binary forms(?: with or without modification)?"),
    "bsd-3-clause": ("endorse", r"may be used to endorse or promote products derived from this software"),
    "bsl-1.0": ("machine executable", r"machine executable object code generated by a source language processor"),
    "gpl": ("redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    "isc": ("hereby granted", r"permission to use copy modify and or distribute this software for any purpose"),
    "mit": ("hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    "mpl-2.0": ("mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    "no-license": ("rights reserved", r"all rights reserved"),
    "unlicense": ("unencumbered", r"this is free and unencumbered software released into the public domain"),
    "zlib": ("express or implied", r"this software is provided as is without any express or implied warranty"),
}
#: More sentences, each with its keyword.
MORE_TEXTS = [
    ("afl-3.0", "academic free", r"licensed under the academic free license version 3 0"),
    ("agpl", "affero", r"you should have received a copy of the gnu affero general public license"),
    ("agpl", "affero", r"under the terms of the gnu affero general public license as published by"),
    ("agpl-3.0", "affero", r"the gnu affero general public license is a free copyleft license for software"),
    ("apache-2.0", "licen", r"unless required by applicable law or agreed to in writing software distributed under the "
                            r"license is distributed on an as is basis"),
    ("apache-2.0", "licen", r"hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
                            r"irrevocable (?:except as stated in this section )?(?:copyright|patent) license"),
    ("apache-2.0", "apache", r"licensed to the apache software foundation(?: asf)? under one or more"),
    ("apache", "apache", r"this product includes software developed by the apache software foundation"),
    ("artistic", "artistic", r"the intent of this document is to state the conditions under which a package may be "
                             r"copied such that the copyright holder maintains some semblance of artistic control"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("bsd", "redistribution", r"redistributions of source code must retain the(?: above)? copyright notice"),
    ("bsd", "redistribution", r"redistributions in binary form must reproduce the(?: above)? copyright notice"),
    ("bsd", "bsd", r"use of this source code is governed by a bsd style license"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("bsl-1.0", "boost", r"distributed under the boost software license version 1 0"),
    ("busl-1.1", "licen", r"the licensor hereby grants you the right to copy modify create derivative works "
                          r"redistribute and make non production use of the licensed work"),
    ("cc-by", "licen", r"creativecommons org licenses by [1-4] \d"),
    ("cc-by-nc", "licen", r"creativecommons org licenses by nc [1-4] \d"),
    ("cc-by-nc-nd", "licen", r"creativecommons org licenses by nc nd [1-4] \d"),
    ("cc-by-nc-sa", "licen", r"creativecommons org licenses by nc sa [1-4] \d"),
    ("cc-by-nd", "licen", r"creativecommons org licenses by nd [1-4] \d"),
    ("cc-by-sa", "licen", r"creativecommons org licenses by sa [1-4] \d"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc0-1.0", "rights", r"waived all copyright and related or neighboring rights"),
    ("cddl-1.0", "common development", r"subject to the terms of the common development and distribution license"),
    ("epl", "eclipse", r"made available under the terms of the eclipse public license"),
    ("eupl", "eupl", r"licensed under the eupl(?: version 1 [12])?"),
    ("gfdl", "free documentation", r"permission is granted to copy distribute and or modify this document under the terms "
                                   r"of the gnu free documentation license"),
    ("gpl", "general public", r"you should have received a copy of the gnu general public license"),
    ("gpl-2.0", "licen", r"the licenses for most software are designed to take away your freedom to share and change it "
                         r"by contrast the gnu general public license is intended"),
    ("lgpl", "licen", r"the licenses for most software are designed to take away your freedom to share and change it "
                      r"by contrast the gnu general public licenses are intended"),
    ("gpl-3.0", "general public", r"the gnu general public license is a free copyleft license for software"),
    ("isc", "granted", r"permission to use copy modify and distribute this software for any purpose with or without fee "
                       r"is hereby granted"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
    ("lgpl", "general public", r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("lgpl", "general public", r"under the terms of the gnu (?:lesser|library) general public license as published by"),
    ("lppl", "latex project", r"may be distributed and or modified under the conditions of the latex project public "
                              r"license"),
    ("mit", "permission notice", r"the above copyright notice and this permission notice(?: [a-z]+ [a-z]+ [a-z]+)? "
                                 r"shall be included in all copies or substantial portions"),
    ("mit", "sublicense", r"to deal in the software without restriction including without limitation the rights to use "
                          r"copy modify merge publish distribute sublicense and or sell copies"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("ncsa", "licen", r"to deal with the software without restriction including without limitation the rights to use copy "
                      r"modify merge publish distribute sublicense"),
    ("odbl", "database", r"made available under the open database license"),
    ("ofl-1.1", "open font", r"this font software is licensed under the sil open font license"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("postgresql", "granted", r"permission to use copy modify and distribute this software and its documentation for any "
                              r"purpose without fee and without a written agreement is hereby granted"),
    ("psf-2.0", "python", r"psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce "
                          r"analyze test perform and or display publicly prepare derivative works distribute and "
                          r"otherwise use python"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("zlib", "granted", r"permission is granted to anyone to use this software for any purpose including commercial "
                        r"applications"),
]
GRANT = (r"(?:licen[cs]ed|released|distributed|available|published|provided|redistributed|shared|offered) under "
         r"(?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?")
#: A text without any of these words has no match for any rule.
SIGNS = ("licen", "spdx", "granted", "redistribut", "public domain", "rights reserved", "endorse or promote",
         "machine executable", "express or implied", "apache", "bsd", "cc by", "cc0", "cecill", "gpl",
         "historical permission", "mit no attribution", "mpl", "creative commons", "creativecommons", "gnu fdl",
         "released under", "distributed under", "available under", "published under", "provided under", "shared under",
         "offered under", "permission notice", "advertising materials", "neighboring rights", "good not evil",
         "buy me a beer", "nasa open source", "perl itself", "perl 5 itself", "perl 6 itself", "openssl project",
         "latex project", "artistic control")


def whole_words(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def license_rules() -> list[Rule]:
    """Every rule: identifier lines before licence texts, grants and mere names."""
    rules = []
    for label in NAMES:
        spdx = label.replace("-", " ").replace(".", " ")
        rules.append(Rule(label, "spdx", f"spdx license identifier {spdx}(?: only| or later)?", 0, 1.0))
    rules += [Rule(label, keyword, text, 1, 0.9) for label, (keyword, text) in TEXTS.items()]
    rules += [Rule(label, keyword, text, 1, 0.9) for label, keyword, text in MORE_TEXTS]
    names = [(label, *name) for label, name in NAMES.items()] + OTHER_NAMES
    names = [(label, keyword, name.replace("license", "licen[cs]e")) for label, keyword, name in names]
    rules += [Rule(label, keyword, GRANT + name, 2, 0.95) for label, keyword, name in names + SHORT_NAMES]
    rules += [Rule(label, keyword, name + " licen[cs]ed", 2, 0.95) for label, keyword, name in SHORT_NAMES]
    rules += [Rule(label, keyword, name, 3, 0.7) for label, keyword, name in names]
    return [r._replace(pattern=whole_words(r.pattern)) for r in rules]
