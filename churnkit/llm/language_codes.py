"""Language codes that web pages declare, and one name for each language."""

# ISO 639-1 codes with the ISO 639-2 codes of the same languages.
TWO_AND_THREE_LETTERS = """
    aa aar  ab abk  ae ave  af afr  ak aka  am amh  an arg  ar ara  as asm  av ava  ay aym  az aze  ba bak
    be bel  bg bul  bi bis  bm bam  bn ben  bo bod  br bre  bs bos  ca cat  ce che  ch cha  co cos  cr cre
    cs ces  cu chu  cv chv  cy cym  da dan  de deu  dv div  dz dzo  ee ewe  el ell  en eng  eo epo  es spa
    et est  eu eus  fa fas  ff ful  fi fin  fj fij  fo fao  fr fra  fy fry  ga gle  gd gla  gl glg  gn grn
    gu guj  gv glv  ha hau  he heb  hi hin  ho hmo  hr hrv  ht hat  hu hun  hy hye  hz her  ia ina  id ind
    ie ile  ig ibo  ii iii  ik ipk  io ido  is isl  it ita  iu iku  ja jpn  jv jav  ka kat  kg kon  ki kik
    kj kua  kk kaz  kl kal  km khm  kn kan  ko kor  kr kau  ks kas  ku kur  kv kom  kw cor  ky kir  la lat
    lb ltz  lg lug  li lim  ln lin  lo lao  lt lit  lu lub  lv lav  mg mlg  mh mah  mi mri  mk mkd  ml mal
    mn mon  mr mar  ms msa  mt mlt  my mya  na nau  nb nob  nd nde  ne nep  ng ndo  nl nld  nn nno  no nor
    nr nbl  nv nav  ny nya  oc oci  oj oji  om orm  or ori  os oss  pa pan  pi pli  pl pol  ps pus  pt por
    qu que  rm roh  rn run  ro ron  ru rus  rw kin  sa san  sc srd  sd snd  se sme  sg sag  si sin  sk slk
    sl slv  sm smo  sn sna  so som  sq sqi  sr srp  ss ssw  st sot  su sun  sv swe  sw swa  ta tam  te tel
    tg tgk  th tha  ti tir  tk tuk  tl tgl  tn tsn  to ton  tr tur  ts tso  tt tat  tw twi  ty tah  ug uig
    uk ukr  ur urd  uz uzb  ve ven  vi vie  vo vol  wa wln  wo wol  xh xho  yi yid  yo yor  za zha  zh zho
    zu zul
"""
# ISO 639-2 codes for bibliographies, where they differ.
BIBLIOGRAPHIC = """
    sq alb  hy arm  eu baq  bo tib  my bur  cs cze  zh chi  cy wel  nl dut  fr fre  ka geo  de ger
    el gre  is ice  mk mac  mi mao  ms may  fa per  ro rum  sk slo
"""
# Withdrawn codes that pages still use, with those that replaced them.
WITHDRAWN = "id in  he iw  yi ji  ro mo"
# Written languages that have a three-letter code only.
THREE_LETTERS_ONLY = """
    arz ast azb ban bar bho ceb chr ckb crh csb dsb fil frr fur gsw haw hmn hsb ilo kab kok lij lmo mai min mni
    mzn nah nap nds new nso pam pap pms pnb sah sat scn sco shn syr szl tet tpi tyv udm vec war wuu yue zgh zza
"""


def _names() -> dict[str, str]:
    names = {code: code for code in THREE_LETTERS_ONLY.split()}
    for pairs in (TWO_AND_THREE_LETTERS, BIBLIOGRAPHIC, WITHDRAWN):
        words = pairs.split()
        for name, other in zip(words[::2], words[1::2]):
            names |= {name: name, other: name}
    return names


# Every accepted code and the name of its language: the two-letter code, if there is one.
LANGUAGE_NAMES = _names()
