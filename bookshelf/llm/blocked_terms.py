"""Words that speak for a site to leave out of training data, by subject.

They only give examples to learn from: in a host's name one is enough, in a page's text several
different ones must meet. Words that are as common on other sites are left out.
"""

from __future__ import annotations

SUBJECTS = {
    "adult": "adult porn porno pornos xxx sex sexy nude nudes naked erotic erotik erotique hentai milf milfs escort "
             "escorts camgirl camgirls webcams fetish hardcore blowjob orgasm orgy stripper strippers hookup hookups",
    "gambling": "casino casinos kasino bet bets betting bookmaker bookmakers gamble gambling poker roulette blackjack "
                "baccarat slots jackpot jackpots lottery lotto bingo wager wagers sportsbook wetten apuestas",
    "medicine": "pills viagra cialis levitra kamagra tramadol xanax valium ambien phentermine steroids painkillers "
                "potenzmittel",
    "malware and piracy": "malware spyware ransomware trojan keylogger keygen keygens warez cracked crackz serialz "
                          "torrent torrents botnet phishing exploit exploits",
    "advertising": "ads adserver adservers adclick adtrack popunder popunders popups clickbait affiliate affiliates "
                   "doubleclick",
    "spam and fraud": "spam spammer spammers scam scams ponzi payday replica replicas backlinks giveaway giveaways "
                      "forex getrich",
}
BLOCKED_TERMS = sorted({word for words in SUBJECTS.values() for word in words.split()})
