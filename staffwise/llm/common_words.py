"""Very common words of the languages that the corpus is expected to hold."""

ENGLISH = "the of and to in is that for with as was on are by be this from at or an it a not have has you"
GERMAN = "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er"
FRENCH = "le la les de des du et un une que qui dans en est pour pas par sur au avec ce il se plus"
SPANISH = "el los las y del en un una por con para es lo no al se su como más o"

COMMON_WORDS = frozenset(" ".join([ENGLISH, GERMAN, FRENCH, SPANISH]).split())
