from worthline.llm.cli import main

main()
